-- The rows that the accepted gazetteer objects give to the six place tables, not yet numbered.
WITH places AS (SELECT * FROM parsed_places WHERE outcome = 'accepted'),
named AS (SELECT seq, gaz_id, unnest(names) AS item, generate_subscripts(names, 1) AS pos FROM places),
identified AS (
    SELECT seq, gaz_id, unnest(identifiers) AS item, generate_subscripts(identifiers, 1) AS pos FROM places
)
SELECT 'gaz_meta' AS table_name, seq, 1 AS pos, gaz_id, pref_title AS value, pref_lang AS lang FROM places
UNION ALL
SELECT 'gaz_name', seq, pos, gaz_id, item.title, item.language FROM named
UNION ALL
SELECT 'gaz_ident_geonames', seq, pos, gaz_id,
    try_cast(regexp_extract(item.value, '^([0-9]+)/?$', 1) AS BIGINT)::VARCHAR, NULL
FROM identified WHERE item.context = 'geonames'
UNION ALL
SELECT 'gaz_ident_' || if(item.context = 'GND-ID', 'gnd', replace(item.context, '-', '_')),
    seq, pos, gaz_id, item.value, NULL
FROM identified WHERE item.context IN ('GND-ID', 'zenon-systemnr', 'zenon-thesaurus')
