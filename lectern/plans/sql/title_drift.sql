WITH cur AS (SELECT DISTINCT ON (id) id, title FROM talks)
SELECT DISTINCT r.id, r.related_id, r.title AS recorded_title, c.title AS current_title
FROM related_talks r JOIN cur c ON c.id = r.related_id
WHERE r.title IS NULL OR r.title <> c.title
