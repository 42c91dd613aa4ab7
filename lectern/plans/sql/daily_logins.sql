-- Logins per UTC day and status (DuckDB).
SELECT CAST(r.ts AS DATE) AS day, j.status, count(*) AS requests
FROM login_resolution_job j JOIN login_requests r ON r.request_id = j.request_id GROUP BY ALL
