-- One nested row per talks row and matching details row (DuckDB).
WITH tl AS (
  SELECT id, coalesce(list(tag ORDER BY tag) FILTER (WHERE tag IS NOT NULL), []::VARCHAR[]) AS tags
  FROM talk_tags GROUP BY id),
e AS (SELECT DISTINCT id, related_id, title FROM related_talks WHERE related_id IS NOT NULL),
el AS (SELECT id,
              list(related_id ORDER BY related_id, title NULLS FIRST) AS WatchNext_id,
              list(title ORDER BY related_id, title NULLS FIRST) AS WatchNext_title
       FROM e GROUP BY id)
SELECT t.id AS _id, t.slug, t.speakers, t.title, t.url, d.description, d.duration, d.publishedAt,
       d.comprehend_analysis, tl.tags, el.WatchNext_id, el.WatchNext_title
FROM talks t
LEFT JOIN talk_details d ON d.id = t.id
LEFT JOIN tl ON tl.id = t.id
LEFT JOIN el ON el.id = t.id
