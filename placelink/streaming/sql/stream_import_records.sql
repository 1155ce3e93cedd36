WITH final AS (SELECT * FROM dnb_meta UNION ALL BY NAME SELECT * EXCLUDE (n_variants) FROM import_authority),
variants AS (SELECT dnb_meta_id FROM dnb_name UNION ALL SELECT dnb_meta_id FROM attach_variant_names),
numbers AS (SELECT dnb_meta_id FROM dnb_old_auth UNION ALL SELECT dnb_meta_id FROM import_authority_old_numbers)
SELECT *, min(id) OVER (PARTITION BY dnb_id) AS first_id,
    (SELECT count(*) FROM variants WHERE dnb_meta_id = id) AS n_variants,
    (SELECT count(*) FROM numbers WHERE dnb_meta_id = id) AS n_old_numbers
FROM final
