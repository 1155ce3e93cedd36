-- The preferred-name matches after an import of both dumps.
WITH places AS (
    SELECT id, gaz_id, pref_title, false AS is_new FROM gaz_meta
    UNION ALL SELECT id, gaz_id, value, true FROM import_gazetteer WHERE table_name = 'gaz_meta'
), r AS MATERIALIZED (SELECT *, KEY(pref_name) AS key FROM grown_records),
p AS MATERIALIZED (SELECT *, KEY(pref_title) AS key FROM places)
SELECT r.id AS dnb_meta_id, p.id AS gaz_meta_id, SCORE(r.key, p.key) AS jarow,
    CASE WHEN r.is_new AND p.is_new THEN 'both' WHEN r.is_new THEN 'dnb' WHEN p.is_new THEN 'gaz' END AS new_side,
    dnb_id, pref_name, gaz_id, pref_title
FROM r, p WHERE jarow >= 0.8
