SELECT DISTINCT id, 'talk_only' AS side FROM talks WHERE id NOT IN (SELECT id FROM talk_details)
UNION ALL
SELECT DISTINCT id, 'details_only' AS side FROM talk_details WHERE id NOT IN (SELECT id FROM talks)
