-- The matches of both kinds at the default threshold.
SELECT 'meta' AS kind, dnb_meta_id AS dnb_row_id, gaz_meta_id AS gaz_row_id, jarow FROM match_preferred_names
UNION ALL SELECT 'names', * FROM match_variant_names
