WITH winners AS (
    SELECT * FROM parsed_places WHERE outcome = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY gaz_id ORDER BY modified_at DESC NULLS LAST, seq DESC) = 1
), places AS (
    SELECT gaz_id, if(gaz_id IN (SELECT gaz_id FROM gaz_meta), 'replaced', 'inserted') AS action,
        seq, pref_title, pref_lang
    FROM winners
    UNION ALL
    SELECT gaz_id, 'kept', NULL, pref_title, pref_lang FROM first_places ANTI JOIN winners USING (gaz_id)
), merged AS (
    SELECT table_name, gaz_id::VARCHAR AS owner FROM delivered_place_rows SEMI JOIN winners USING (seq)
    UNION ALL
    SELECT table_name, owner FROM stored_rows ANTI JOIN winners ON owner = gaz_id::VARCHAR
)
SELECT places.*,
    count(*) FILTER (table_name = 'gaz_name') AS n_names,
    count(*) FILTER (table_name = 'gaz_ident_gnd') AS n_gnd,
    count(*) FILTER (table_name = 'gaz_ident_geonames') AS n_geonames
FROM places JOIN merged ON owner = gaz_id::VARCHAR GROUP BY ALL
