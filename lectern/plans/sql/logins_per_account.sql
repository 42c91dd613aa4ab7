-- Matched logins of each account (DuckDB).
SELECT j.userId, count(*) AS logins, min(r.ts) AS first_ts, max(r.ts) AS last_ts
FROM login_resolution_job j JOIN login_requests r ON r.request_id = j.request_id
WHERE j.status = 'matched' GROUP BY j.userId
