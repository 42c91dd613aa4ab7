-- The hundred stored talks with the most answered requests (DuckDB).
SELECT CAST(row_number() OVER (ORDER BY requests DESC, id) AS INTEGER) AS rank, id,
       (SELECT min(title) FROM talks t WHERE t.id = q.id) AS title, requests
FROM (SELECT id, count(DISTINCT request_id) AS requests FROM (
      SELECT DISTINCT r.request_id, r.id, r.ts
      FROM watch_next_request_job j JOIN watch_requests r ON r.request_id = j.request_id
      WHERE j.status = 'ok') GROUP BY id) q
ORDER BY requests DESC, id LIMIT 100
