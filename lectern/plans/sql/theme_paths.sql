-- Learning path of each of the seven themes over the unfiltered catalog (DuckDB).
WITH tl AS (
  SELECT id, coalesce(list(tag ORDER BY tag) FILTER (WHERE tag IS NOT NULL), []::VARCHAR[]) AS tags
  FROM talk_tags GROUP BY id),
c AS (
  SELECT row_number() OVER () AS rn, t.id AS _id, d.publishedAt, d.duration, tl.tags
  FROM talks t LEFT JOIN talk_details d ON d.id = t.id LEFT JOIN tl ON tl.id = t.id),
m AS (SELECT rn, _id, publishedAt, duration, unnest(list_distinct(tags)) AS theme FROM c),
f AS (
  SELECT *, CASE WHEN regexp_full_match(duration, '\s*([+-]?[0-9]+)(\.[0-9]+)?\s*')
                 THEN CAST(regexp_extract(duration, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS secs
  FROM m
  WHERE theme IN ('Mars', 'dark matter', 'rocket science', 'innovation', 'exploration', 'NASA', 'Universe')),
s AS (
  SELECT theme, list(_id ORDER BY publishedAt NULLS FIRST, _id) AS talk_ids, count(*) AS n,
         round(sum(secs) / 60.0) AS minutes
  FROM f GROUP BY theme HAVING count(*) >= 3),
l AS (
  SELECT *, list_aggr(list_transform(string_split(lower(theme), ' '), lambda w: upper(w[1]) || w[2:]),
                      'string_agg', ' ') AS label
  FROM s)
SELECT theme AS _id, talk_ids, 'Explore: ' || label AS path_title, CAST(n AS INTEGER) AS talks_count,
       CAST(minutes AS DOUBLE) AS total_duration_minutes, 'Expert in ' || label AS badge_to_unlock,
       'A path of ' || CAST(n AS VARCHAR) || ' talk (' || CAST(CAST(minutes AS BIGINT) AS VARCHAR)
         || '.0 min) to explore the theme of ''' || theme || '''.' AS path_description,
       theme AS main_tag
FROM l
