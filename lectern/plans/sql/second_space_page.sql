-- The second page of the tag "space" (DuckDB).
SELECT position, _id, title, details, mainSpeaker, url, keyPhrases FROM tag_pages WHERE tag = 'space' AND page = 2
