-- Watch requests per UTC day and status (DuckDB).
SELECT CAST(r.ts AS DATE) AS day, j.status, count(DISTINCT r.request_id) AS requests
FROM watch_next_request_job j JOIN watch_requests r ON r.request_id = j.request_id
GROUP BY ALL
