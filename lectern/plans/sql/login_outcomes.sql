-- Login requests resolved to stored accounts by lower-cased name (DuckDB).
WITH r AS (
  SELECT request_id,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS obj,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
              THEN json_extract_string(body, '$.username') END AS u,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
              THEN json_extract_string(body, '$.password') END AS p
  FROM login_requests),
owners AS (
  SELECT username, arg_min(_id, _id) AS uid, arg_min(userType, _id) AS utype
  FROM accounts WHERE username IS NOT NULL GROUP BY username)
SELECT r.request_id,
       CASE WHEN NOT coalesce(r.obj, false) THEN 'malformed'
            WHEN r.u IS NULL OR r.u = '' OR r.p IS NULL OR r.p = '' THEN 'invalid'
            WHEN o.uid IS NULL THEN 'unknown' ELSE 'matched' END AS status,
       CASE WHEN coalesce(r.obj, false) AND r.u <> '' AND r.p <> '' THEN o.uid END AS userId,
       CASE WHEN coalesce(r.obj, false) AND r.u <> '' AND r.p <> '' AND o.uid IS NOT NULL THEN o.username END AS username,
       CASE WHEN coalesce(r.obj, false) AND r.u <> '' AND r.p <> '' THEN o.utype END AS userType
FROM r LEFT JOIN owners o ON o.username = lower(r.u)
