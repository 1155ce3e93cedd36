WITH written AS (
    SELECT table_name, gaz_id::VARCHAR AS owner, value FROM delivered_place_rows
    UNION ALL SELECT 'dnb_meta', dnb_id, pref_name FROM import_authority
    UNION ALL SELECT 'dnb_name', dnb_meta_id, var_name FROM attach_variant_names
    UNION ALL SELECT 'dnb_old_auth', dnb_meta_id, gnd_id FROM import_authority_old_numbers
)
SELECT table_name, count(owner) AS n_rows, nullif(count(owner), 0) AS max_id,
    count(DISTINCT owner) AS n_owners, count(owner) - count(value) AS n_null
FROM (SELECT unnest(['dnb_meta', 'dnb_name', 'dnb_old_auth', 'gaz_meta', 'gaz_name', 'gaz_ident_geonames',
    'gaz_ident_gnd', 'gaz_ident_zenon_systemnr', 'gaz_ident_zenon_thesaurus']) AS table_name)
LEFT JOIN written USING (table_name)
GROUP BY ALL
