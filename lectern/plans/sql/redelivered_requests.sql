SELECT request_id, count(*) AS copies FROM watch_requests GROUP BY request_id HAVING count(*) >= 2
