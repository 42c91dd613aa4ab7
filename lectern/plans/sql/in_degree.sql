SELECT t.id, count(DISTINCT r.id) AS in_links FROM (SELECT DISTINCT id FROM talks) t
LEFT JOIN related_talks r ON r.related_id = t.id GROUP BY t.id
