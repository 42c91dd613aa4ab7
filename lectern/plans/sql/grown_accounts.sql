-- The accounts and the accepted sign-ups (DuckDB).
SELECT _id, username, userType FROM accounts
UNION ALL
SELECT CAST(request_id AS VARCHAR), username, userType FROM signup_intake_job WHERE status = 'accepted'
