WITH stored_names AS (
    SELECT dnb_id, list(DISTINCT var_name) AS held
    FROM dnb_name JOIN dnb_meta ON dnb_meta.id = dnb_meta_id GROUP BY ALL
), compared AS (
    SELECT dnb_id, s.id IS NULL AS is_new,
        if(is_new, '', concat_ws(',',
            if(d.owl_geonames IS DISTINCT FROM s.owl_geonames, 'owl_geonames', NULL),
            if(d.owl_gnd IS DISTINCT FROM s.owl_gnd, 'owl_gnd', NULL),
            if(d.owl_loc IS DISTINCT FROM s.owl_loc, 'owl_loc', NULL),
            if(d.owl_viaf IS DISTINCT FROM s.owl_viaf, 'owl_viaf', NULL),
            if(d.owl_wikidata IS DISTINCT FROM s.owl_wikidata, 'owl_wikidata', NULL),
            if(d.pref_name IS DISTINCT FROM s.pref_name, 'pref_name', NULL))) AS changed_columns,
        len(list_intersect(var_names, coalesce(held, []))) AS n_common,
        len(list_distinct(var_names)) - n_common AS n_names_added,
        coalesce(len(held), 0) - n_common AS n_names_removed
    FROM latest_records AS d LEFT JOIN first_records AS s USING (dnb_id) LEFT JOIN stored_names USING (dnb_id)
)
SELECT dnb_id,
    CASE WHEN is_new THEN 'new'
         WHEN changed_columns = '' AND n_names_added = 0 AND n_names_removed = 0 THEN 'unchanged'
         ELSE 'changed' END AS status,
    changed_columns, n_names_added, n_names_removed
FROM compared
