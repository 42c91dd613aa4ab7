-- Accounts opened per month and how many of them log in during each later month (DuckDB).
WITH opened AS (
  SELECT username, ts, CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month
  FROM signup_intake_job JOIN signup_requests USING (request_id) WHERE status = 'accepted'),
logins AS (
  SELECT lower(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.username') END) AS username, ts,
         CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month
  FROM login_resolution_job JOIN login_requests USING (request_id) WHERE status NOT IN ('malformed', 'invalid')),
months AS (
  SELECT CAST(unnest(generate_series((SELECT min(month) FROM opened),
                                     (SELECT CAST(date_trunc('month', max(ts) AT TIME ZONE 'UTC') AS DATE) FROM login_requests),
                                     INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT o.month AS signup_month, CAST(date_diff('month', o.month, m.month) AS INTEGER) AS months_later,
       count(DISTINCT o.username) AS accounts, count(DISTINCT l.username) AS active
FROM opened o JOIN months m ON m.month >= o.month
LEFT JOIN logins l ON l.username = o.username AND l.month = m.month AND l.ts >= o.ts
GROUP BY o.month, m.month
