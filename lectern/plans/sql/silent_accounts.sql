-- Accounts that no login resolves to, with the visible reason (DuckDB).
SELECT _id, username,
       CASE WHEN username IS NULL THEN 'null_name' WHEN username <> lower(username) THEN 'not_lower'
            WHEN username <> trim(username) THEN 'padded'
            WHEN EXISTS (SELECT 1 FROM accounts b WHERE b.username = a.username AND b._id < a._id) THEN 'shadowed'
            ELSE 'inactive' END AS reason
FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM login_resolution_job j WHERE j.status = 'matched' AND j.userId = a._id)
