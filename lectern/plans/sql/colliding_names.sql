-- Usernames that are equal but for case and outer spaces (DuckDB).
SELECT lower(trim(username)) AS normal_name, count(*) AS accounts, list(_id ORDER BY _id) AS ids,
       count(DISTINCT username) < count(*) AS exact_repeats
FROM accounts WHERE username IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
