SELECT DISTINCT a.id AS id_a, a.related_id AS id_b FROM related_talks a JOIN related_talks b
ON a.id = b.related_id AND a.related_id = b.id WHERE a.id < a.related_id
