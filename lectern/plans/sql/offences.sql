-- The number of offending items per check of the raw tables (DuckDB).
SELECT 'repeated_talk_rows' AS "check", (SELECT count(*) FROM talks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM talks)) AS value
UNION ALL SELECT 'talks_without_details',
  (SELECT count(DISTINCT id) FROM talks WHERE id NOT IN (SELECT id FROM talk_details WHERE id IS NOT NULL))
UNION ALL SELECT 'details_without_talks',
  (SELECT count(DISTINCT id) FROM talk_details WHERE id NOT IN (SELECT id FROM talks WHERE id IS NOT NULL))
UNION ALL SELECT 'ids_with_several_details', (SELECT count(*) FROM detail_duplicate_ids)
UNION ALL SELECT 'bad_durations', (SELECT count(*) FROM duration_parse_audit WHERE status = 'bad')
UNION ALL SELECT 'orphan_tag_rows', (SELECT CAST(coalesce(sum("rows"), 0) AS BIGINT) FROM orphan_tag_rows)
UNION ALL SELECT 'repeated_tag_rows', (SELECT count(*) FROM talk_tags) - (SELECT count(*) FROM (SELECT DISTINCT * FROM talk_tags))
UNION ALL SELECT 'dangling_edges',
  (SELECT count(*) FROM related_talks WHERE related_id NOT IN (SELECT id FROM talks WHERE id IS NOT NULL))
UNION ALL SELECT 'self_links', (SELECT count(*) FROM related_talks WHERE related_id = id)
