WITH variants AS (SELECT dnb_meta_id FROM dnb_name UNION ALL SELECT dnb_meta_id FROM attach_variant_names),
numbers AS (SELECT dnb_meta_id FROM dnb_old_auth UNION ALL SELECT dnb_meta_id FROM import_authority_old_numbers)
SELECT dnb_id, count(*) AS n_rows, min(id) AS first_id, max(id) AS last_id,
    sum((SELECT count(*) FROM variants WHERE dnb_meta_id = id))::BIGINT AS n_variants,
    sum((SELECT count(*) FROM numbers WHERE dnb_meta_id = id))::BIGINT AS n_old_numbers
FROM grown_records GROUP BY dnb_id
