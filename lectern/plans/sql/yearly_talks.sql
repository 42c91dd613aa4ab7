SELECT CAST(substr(publishedAt, 1, 4) AS INTEGER) AS year, count(*) AS rows, count(DISTINCT id) AS talks,
       sum(CASE WHEN regexp_full_match(duration, '\s*([+-]?[0-9]+)(\.[0-9]+)?\s*')
                THEN CAST(regexp_extract(duration, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END) AS seconds
FROM talk_details WHERE regexp_full_match(substr(publishedAt, 1, 4), '[0-9]{4}') GROUP BY 1
