SELECT r.id AS dnb_meta_id, p.id AS gaz_meta_id, SCORE(r.key, p.key) AS jarow
FROM keyed_records AS r, keyed_places AS p WHERE jarow >= 0.8
