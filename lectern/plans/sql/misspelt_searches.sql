-- Typed tags that miss by case or outer spaces only (DuckDB).
SELECT s.tag, min(t.tag) AS meant, (SELECT count(*) FROM search_requests c WHERE c.tag = s.tag) AS requests
FROM (SELECT DISTINCT tag FROM search_requests) s
JOIN (SELECT DISTINCT unnest(tags) AS tag FROM theme_filter) t ON lower(trim(t.tag)) = lower(trim(s.tag))
WHERE s.tag NOT IN (SELECT unnest(tags) FROM theme_filter) GROUP BY s.tag
