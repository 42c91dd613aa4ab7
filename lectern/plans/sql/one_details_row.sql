-- One details row per talk, each column chosen separately among its rows (DuckDB).
WITH dated AS (
  SELECT *, regexp_replace(publishedAt, '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', '\3-\1-\2') AS day FROM talk_details),
r AS (
  SELECT id, description, comprehend_analysis,
         CASE WHEN regexp_full_match(duration, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
              THEN CAST(regexp_extract(duration, '[+-]?[0-9]+') AS BIGINT)
              WHEN regexp_full_match(duration, 'PT([0-9]+H)?([0-9]+M)?([0-9]+S)?') AND duration <> 'PT'
              THEN coalesce(TRY_CAST(regexp_extract(duration, '([0-9]+)H', 1) AS BIGINT), 0) * 3600
                 + coalesce(TRY_CAST(regexp_extract(duration, '([0-9]+)M', 1) AS BIGINT), 0) * 60
                 + coalesce(TRY_CAST(regexp_extract(duration, '([0-9]+)S', 1) AS BIGINT), 0) END AS s,
         CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)?')
              THEN strftime(TRY_CAST(rtrim(day, 'Z') AS TIMESTAMP), '%Y-%m-%dT%H:%M:%SZ') END AS t
  FROM dated)
SELECT id, first(description ORDER BY length(description) DESC, description) FILTER (description IS NOT NULL) AS description,
       CAST(max(s) FILTER (s >= 0) AS VARCHAR) AS duration, max(t) AS publishedAt,
       min(comprehend_analysis) FILTER (comprehend_analysis.KeyPhrases IS NOT NULL) AS comprehend_analysis,
       count(DISTINCT description) > 1 OR count(DISTINCT s) FILTER (s >= 0) > 1 OR count(DISTINCT t) > 1 AS conflict
FROM r GROUP BY id
