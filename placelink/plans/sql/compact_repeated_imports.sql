WITH moves AS (SELECT id AS dnb_meta_id, min(id) OVER (PARTITION BY dnb_id) AS survivor FROM dnb_meta)
SELECT 'gaz_meta' AS table_name, min(id) AS id, gaz_id AS owner_id, count(*) AS n_copies
FROM gaz_meta GROUP BY gaz_id
UNION ALL SELECT 'gaz_name', min(id), gaz_id, count(*) FROM gaz_name GROUP BY gaz_id, title, lang
UNION ALL SELECT 'gaz_ident_gnd', min(id), gaz_id, count(*) FROM gaz_ident_gnd GROUP BY gaz_id, gnd_id
UNION ALL SELECT 'gaz_ident_geonames', min(id), gaz_id, count(*)
FROM gaz_ident_geonames GROUP BY gaz_id, geonames_id
UNION ALL SELECT 'dnb_meta', min(id), min(id), count(*) FROM dnb_meta GROUP BY dnb_id
UNION ALL SELECT 'dnb_name', min(id), coalesce(survivor, dnb_meta_id) AS parent, count(*)
FROM dnb_name LEFT JOIN moves USING (dnb_meta_id) GROUP BY parent, var_name
UNION ALL SELECT 'dnb_old_auth', min(id), coalesce(survivor, dnb_meta_id) AS parent, count(*)
FROM dnb_old_auth LEFT JOIN moves USING (dnb_meta_id) GROUP BY parent, number, prefix, gnd_id
