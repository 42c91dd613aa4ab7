-- All result pages of all tags, six cards a page (DuckDB).
SELECT tag, CAST((r - 1) // 6 + 1 AS INTEGER) AS page, CAST((r - 1) % 6 + 1 AS INTEGER) AS position, _id, title, details, mainSpeaker, url, keyPhrases
FROM (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY _id, details NULLS FIRST,
                                   coalesce(array_to_string(keyPhrases, chr(10)), '')) AS r
      FROM (SELECT _id, title, description AS details, coalesce(speakers, '') AS mainSpeaker, coalesce(url, '') AS url,
                   coalesce(comprehend_analysis.KeyPhrases, []) AS keyPhrases, unnest(list_distinct(tags)) AS tag
            FROM theme_filter))
