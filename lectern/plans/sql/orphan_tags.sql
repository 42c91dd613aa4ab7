SELECT id, count(*) AS rows FROM talk_tags WHERE id NOT IN (SELECT id FROM talks) GROUP BY id
