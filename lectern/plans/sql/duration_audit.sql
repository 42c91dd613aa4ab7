-- Every detail row's duration, parsed and classified (DuckDB).
SELECT id, duration AS raw,
       CASE WHEN regexp_full_match(duration, '\s*([+-]?[0-9]+)(\.[0-9]+)?\s*')
            THEN CAST(regexp_extract(duration, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS seconds,
       CASE WHEN duration IS NULL OR regexp_full_match(duration, '\s*') THEN 'missing'
            WHEN regexp_full_match(duration, '\s*[0-9]+\s*') THEN 'whole'
            WHEN regexp_full_match(duration, '\s*([+-]?[0-9]+)(\.[0-9]+)\s*') THEN 'fraction'
            ELSE 'bad' END AS status
FROM talk_details
