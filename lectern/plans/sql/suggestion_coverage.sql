-- How many stored talks are served by links, by tags or not at all (DuckDB).
SELECT o.outcome,
       CASE WHEN o.outcome = 'none'
            THEN (SELECT count(DISTINCT _id) FROM theme_filter WHERE _id NOT IN (SELECT source_id FROM watch_next_all))
            ELSE (SELECT count(DISTINCT source_id) FROM watch_next_all WHERE via = o.outcome) END AS talks,
       (SELECT count(*) FROM watch_next_all WHERE via = o.outcome) AS suggestions
FROM (VALUES ('link'), ('tag'), ('none')) o(outcome)
