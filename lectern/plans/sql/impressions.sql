-- How often each talk is suggested over all answered requests (DuckDB).
SELECT w._id, count(*) AS impressions, count(*) FILTER (WHERE via = 'link') AS by_link,
       count(*) FILTER (WHERE via = 'tag') AS by_tag
FROM (
      SELECT DISTINCT r.request_id, r.id, r.ts
      FROM watch_next_request_job j JOIN watch_requests r ON r.request_id = j.request_id
      WHERE j.status = 'ok') a
JOIN watch_next_all w ON w.source_id = a.id GROUP BY w._id
