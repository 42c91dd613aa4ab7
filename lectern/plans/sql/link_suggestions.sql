-- Suggestions that come from links (DuckDB).
SELECT source_id, _id, title, url FROM watch_next_all WHERE via = 'link'
