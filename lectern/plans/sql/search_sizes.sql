-- Matches, pages and returned cards of every logged search (DuckDB).
SELECT s.request_id, coalesce(m.n, 0) AS matches,
       CASE WHEN s.doc_per_page >= 1 THEN CAST(ceil(coalesce(m.n, 0) / s.doc_per_page) AS BIGINT) END AS pages,
       coalesce(a.n, 0) AS returned
FROM search_requests s
LEFT JOIN (SELECT tag, count(*) AS n FROM tag_pages GROUP BY tag) m ON m.tag = s.tag
LEFT JOIN (SELECT request_id, count(*) AS n FROM tag_search_request_job GROUP BY request_id) a
  ON a.request_id = s.request_id
