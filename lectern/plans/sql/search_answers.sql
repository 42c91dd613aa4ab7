-- The cards on the requested page of every logged search (DuckDB).
SELECT s.request_id, CAST(m.r - (s.page - 1) * s.doc_per_page AS INTEGER) AS position, _id, title, details, mainSpeaker, url, keyPhrases
FROM search_requests s
JOIN (SELECT *, (page - 1) * 6 + position AS r FROM tag_pages) m
  ON m.tag = s.tag AND m.r > (s.page - 1) * s.doc_per_page AND m.r <= s.page * s.doc_per_page
WHERE s.page >= 1 AND s.doc_per_page >= 1
