-- One row per entry of each learning path (DuckDB).
SELECT path_id, CAST(position AS INTEGER) AS position, talk_id,
       (SELECT min(title) FROM talks t WHERE t.id = talk_id) AS title
FROM (SELECT _id AS path_id, generate_subscripts(talk_ids, 1) AS position, unnest(talk_ids) AS talk_id
      FROM learning_path_job)
