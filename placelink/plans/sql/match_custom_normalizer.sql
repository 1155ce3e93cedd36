SELECT r.id AS dnb_meta_id, p.id AS gaz_meta_id, SCORE(r.key, p.key) AS jarow
FROM core_keys AS r, core_keys AS p WHERE r.table_name = 'dnb_meta' AND p.table_name = 'gaz_meta' AND jarow >= 0.9
