SELECT lower(trim(tag, ' ')) AS normal_tag, list_sort(list(DISTINCT tag)) AS spellings, count(DISTINCT id) AS talks
FROM talk_tags WHERE tag IS NOT NULL GROUP BY 1 HAVING count(DISTINCT tag) >= 2
