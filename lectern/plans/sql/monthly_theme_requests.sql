-- Answered requests per theme of the talk and UTC month (DuckDB).
SELECT s.theme, CAST(date_trunc('month', a.ts) AS DATE) AS month, count(DISTINCT a.request_id) AS requests
FROM (
      SELECT DISTINCT r.request_id, r.id, r.ts
      FROM watch_next_request_job j JOIN watch_requests r ON r.request_id = j.request_id
      WHERE j.status = 'ok') a
JOIN (SELECT DISTINCT _id, unnest(tags) AS theme FROM theme_filter) s ON s._id = a.id
WHERE s.theme IN ('Mars', 'dark matter', 'rocket science', 'innovation', 'exploration', 'NASA', 'Universe')
GROUP BY ALL
