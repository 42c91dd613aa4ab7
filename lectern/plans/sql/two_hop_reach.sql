WITH e AS (SELECT DISTINCT id AS s, related_id AS d FROM related_talks WHERE related_id IS NOT NULL AND related_id <> id)
SELECT a.s AS source_id, b.d AS target_id, count(DISTINCT a.d) AS via_count
FROM e a JOIN e b ON b.s = a.d
WHERE b.d <> a.s AND NOT EXISTS (SELECT 1 FROM e x WHERE x.s = a.s AND x.d = b.d)
GROUP BY 1, 2
