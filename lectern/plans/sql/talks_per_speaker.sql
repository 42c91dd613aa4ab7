-- Talks and publication span of each speaker (DuckDB).
SELECT s.speaker, count(DISTINCT s.id) AS talks, min(d.publishedAt) AS first_published, max(d.publishedAt) AS last_published
FROM (SELECT id, trim(unnest(string_split(speakers, ', '))) AS speaker FROM talks) s
LEFT JOIN talk_details d ON d.id = s.id
WHERE s.speaker <> '' GROUP BY s.speaker
