-- Talks, rows and stored talks of each tag (DuckDB).
SELECT t.tag, count(DISTINCT t.id) AS talks, count(*) AS "rows",
       (SELECT count(DISTINCT _id) FROM (SELECT _id, unnest(tags) AS tag FROM theme_filter) s WHERE s.tag = t.tag) AS stored_talks
FROM talk_tags t WHERE t.tag IS NOT NULL GROUP BY t.tag
