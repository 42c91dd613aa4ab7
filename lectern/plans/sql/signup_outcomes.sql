-- Sign-up decisions: first valid request per new lower-cased name is accepted (DuckDB).
WITH r AS (
  SELECT request_id, ts,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS obj,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
              THEN json_extract_string(body, '$.username') END AS u,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
              THEN json_extract_string(body, '$.password') END AS p,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
              THEN json_extract_string(body, '$.userType') END AS utype
  FROM signup_requests),
v AS (
  SELECT *, coalesce(obj, false) AND u IS NOT NULL AND u <> '' AND p IS NOT NULL AND p <> '' AS valid,
         lower(u) IN (SELECT username FROM accounts WHERE username IS NOT NULL) AS taken
  FROM r),
w AS (
  SELECT *, row_number() OVER (PARTITION BY lower(u) ORDER BY ts, request_id) AS k
  FROM v WHERE valid AND NOT taken)
SELECT v.request_id, lower(v.u) AS username, v.utype AS userType,
       CASE WHEN NOT coalesce(v.obj, false) THEN 'malformed'
            WHEN NOT v.valid THEN 'invalid'
            WHEN v.taken THEN 'conflict'
            WHEN w.k = 1 THEN 'accepted' ELSE 'duplicate' END AS status
FROM v LEFT JOIN w ON w.request_id = v.request_id
