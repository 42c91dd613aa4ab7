SELECT CAST(timezone('UTC', ts) AS DATE) AS day, lower(trim(tag, ' ')) AS tag, count(*) AS requests
FROM search_requests GROUP BY 1, 2
