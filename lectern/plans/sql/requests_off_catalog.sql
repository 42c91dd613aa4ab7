-- Requested ids outside the stored catalog (DuckDB).
SELECT r.id, count(DISTINCT r.request_id) AS requests, r.id IN (SELECT id FROM talks) AS in_talks
FROM watch_next_request_job j JOIN watch_requests r ON r.request_id = j.request_id
WHERE j.status = 'not_found' GROUP BY r.id
