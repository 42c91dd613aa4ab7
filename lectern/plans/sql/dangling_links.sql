SELECT related_id, count(DISTINCT id) AS sources, count(*) AS edges FROM related_talks
WHERE related_id IS NOT NULL AND related_id NOT IN (SELECT id FROM talks) GROUP BY related_id
