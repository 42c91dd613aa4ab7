SELECT id, sum(n) AS rows, count(*) AS versions
FROM (SELECT id, description, duration, publishedAt, comprehend_analysis, count(*) AS n
      FROM talk_details GROUP BY ALL) GROUP BY id HAVING sum(n) >= 2
