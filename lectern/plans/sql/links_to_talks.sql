-- Links whose target is a talk: as written, without spaces, or by a title that one talk has (DuckDB).
WITH known AS (SELECT id, min(title) AS title FROM talks GROUP BY id),
owners AS (SELECT title, min(id) AS id FROM talks WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT id) = 1),
found AS (
  SELECT r.id, coalesce(k.id, t.id, o.id) AS target,
         CASE WHEN k.id IS NOT NULL THEN 1 WHEN t.id IS NOT NULL THEN 2 ELSE 3 END AS step
  FROM related_talks r LEFT JOIN known k ON k.id = r.related_id
  LEFT JOIN known t ON t.id = trim(r.related_id) LEFT JOIN owners o ON o.title = r.title)
SELECT f.id, f.target AS related_id, any_value(known.title) AS title,
       CASE min(step) WHEN 1 THEN 'kept' WHEN 2 THEN 'trimmed' ELSE 'by_title' END AS repair
FROM found f JOIN known ON known.id = f.target GROUP BY f.id, f.target
