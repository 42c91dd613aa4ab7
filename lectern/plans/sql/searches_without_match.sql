-- Typed tags that no stored talk carries (DuckDB).
SELECT tag, count(*) AS requests, min(ts) AS first_ts, max(ts) AS last_ts
FROM search_requests WHERE tag NOT IN (SELECT unnest(tags) FROM theme_filter) GROUP BY tag
