-- Catalog rows by the number of theme keywords among their tags (DuckDB).
SELECT CAST(coalesce(len(list_intersect(tags, ['space', 'aliens', 'asteroid', 'astronomy', 'Big Bang', 'dark matter',
  'exploration', 'evolution', 'innovation', 'Mars', 'Moon', 'planets', 'NASA', 'quantum',
  'rocket science', 'Solar System', 'Sun', 'String Theory', 'Universe'])), 0) AS INTEGER) AS overlap,
       count(*) AS "rows", count(DISTINCT _id) AS talks
FROM build_catalog GROUP BY 1
