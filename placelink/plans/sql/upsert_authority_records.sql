WITH winners AS (
    SELECT latest_records.*, if(stored.id IS NULL, 'inserted', 'updated') AS action,
        coalesce(stored.id, (SELECT coalesce(max(id), 0) FROM dnb_meta)
            + count(*) FILTER (stored.id IS NULL) OVER (ORDER BY seq)) AS id
    FROM latest_records LEFT JOIN first_records AS stored USING (dnb_id)
), merged AS (
    SELECT * FROM winners
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM dnb_meta ANTI JOIN winners USING (dnb_id)
)
SELECT id, dnb_id, pref_name, owl_geonames, owl_gnd, owl_loc, owl_viaf, owl_wikidata, action,
    coalesce(len(var_names), (SELECT count(*) FROM dnb_name WHERE dnb_meta_id = merged.id)) AS n_variants,
    coalesce(len(old_numbers), (SELECT count(*) FROM dnb_old_auth WHERE dnb_meta_id = merged.id)) AS n_old_numbers
FROM merged
