-- The learning paths that list each talk (DuckDB).
SELECT talk_id, CAST(count(DISTINCT _id) AS INTEGER) AS paths, list(DISTINCT _id ORDER BY _id) AS themes
FROM (SELECT _id, unnest(talk_ids) AS talk_id FROM learning_path_job) GROUP BY talk_id
