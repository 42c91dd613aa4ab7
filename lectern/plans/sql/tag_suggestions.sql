-- Suggestions that come from shared tags (DuckDB).
SELECT source_id, _id, title, url FROM watch_next_all WHERE via = 'tag'
