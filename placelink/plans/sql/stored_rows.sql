-- The seven stored tables in one, with each row's owner and main value as text.
SELECT 'gaz_meta' AS table_name, id, gaz_id::VARCHAR AS owner, pref_title AS value FROM gaz_meta
UNION ALL SELECT 'gaz_name', id, gaz_id, title FROM gaz_name
UNION ALL SELECT 'gaz_ident_gnd', id, gaz_id, gnd_id FROM gaz_ident_gnd
UNION ALL SELECT 'gaz_ident_geonames', id, gaz_id, geonames_id FROM gaz_ident_geonames
UNION ALL SELECT 'dnb_meta', id, dnb_id, pref_name FROM dnb_meta
UNION ALL SELECT 'dnb_name', id, dnb_meta_id, var_name FROM dnb_name
UNION ALL SELECT 'dnb_old_auth', id, dnb_meta_id, gnd_id FROM dnb_old_auth
