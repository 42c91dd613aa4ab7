-- Exact matches and near misses of the nineteen theme keywords (DuckDB).
SELECT keyword, (SELECT count(DISTINCT id) FROM talk_tags WHERE tag = keyword) AS tagged_talks,
       (SELECT count(DISTINCT _id) FROM (SELECT _id, unnest(tags) AS tag FROM theme_filter) s WHERE s.tag = keyword) AS stored_talks,
       (SELECT count(DISTINCT id) FROM talk_tags WHERE lower(trim(tag)) = lower(trim(keyword)))
         - (SELECT count(DISTINCT id) FROM talk_tags WHERE tag = keyword) AS near_miss_talks
FROM (SELECT unnest(['space', 'aliens', 'asteroid', 'astronomy', 'Big Bang', 'dark matter',
  'exploration', 'evolution', 'innovation', 'Mars', 'Moon', 'planets', 'NASA', 'quantum',
  'rocket science', 'Solar System', 'Sun', 'String Theory', 'Universe']) AS keyword)
