-- Watch-next suggestions of every stored talk, with the naive all-pairs fallback (DuckDB).
WITH tl AS (
  SELECT id, coalesce(list(tag ORDER BY tag) FILTER (WHERE tag IS NOT NULL), []::VARCHAR[]) AS tags
  FROM talk_tags GROUP BY id),
el AS (SELECT id, list(DISTINCT related_id) AS WatchNext_id
       FROM related_talks WHERE related_id IS NOT NULL GROUP BY id),
c AS (
  SELECT t.id AS _id, t.title, t.url, tl.tags, el.WatchNext_id
  FROM talks t LEFT JOIN talk_details d ON d.id = t.id
  LEFT JOIN tl ON tl.id = t.id LEFT JOIN el ON el.id = t.id
  WHERE len(list_intersect(tl.tags, ['space', 'aliens', 'asteroid', 'astronomy', 'Big Bang', 'dark matter',
    'exploration', 'evolution', 'innovation', 'Mars', 'Moon', 'planets', 'NASA', 'quantum',
    'rocket science', 'Solar System', 'Sun', 'String Theory', 'Universe'])) >= 3),
st AS (SELECT DISTINCT ON (_id) * FROM c),
lk AS (
  SELECT DISTINCT x.source_id, t._id, t.title, t.url
  FROM (SELECT _id AS source_id, unnest(WatchNext_id) AS tid FROM st) x JOIN st t ON t._id = x.tid),
tg AS (SELECT _id, unnest(tags) AS tag FROM st),
fb AS (
  SELECT DISTINCT a._id AS source_id, b._id AS cand
  FROM tg a JOIN tg b ON a.tag = b.tag AND a._id <> b._id
  WHERE a._id NOT IN (SELECT source_id FROM lk)),
fr AS (SELECT source_id, cand, row_number() OVER (PARTITION BY source_id ORDER BY cand) AS r FROM fb)
SELECT source_id, _id, title, url, 'link' AS via FROM lk
UNION ALL
SELECT fr.source_id, t._id, t.title, t.url, 'tag' AS via FROM fr JOIN st t ON t._id = fr.cand WHERE r <= 3
