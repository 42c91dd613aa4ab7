WITH t AS (SELECT DISTINCT id, tag FROM talk_tags WHERE tag IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS talks FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag GROUP BY 1, 2
