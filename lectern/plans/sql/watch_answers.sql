-- Status and suggestions of every distinct watch request (DuckDB).
SELECT r.request_id,
       CASE WHEN r.id IS NULL OR r.id = '' THEN 'invalid'
            WHEN NOT EXISTS (SELECT 1 FROM theme_filter s WHERE s._id = r.id) THEN 'not_found'
            ELSE 'ok' END AS status,
       coalesce(w.suggestions, []) AS suggestions
FROM (SELECT DISTINCT request_id, id FROM watch_requests) r
LEFT JOIN (SELECT source_id, list({'_id': _id, 'title': title, 'url': url} ORDER BY _id) AS suggestions
           FROM watch_next_all GROUP BY source_id) w ON w.source_id = r.id
