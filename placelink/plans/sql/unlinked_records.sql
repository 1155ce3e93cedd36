SELECT dnb_id, pref_name,
    (SELECT count(DISTINCT var_name) FROM dnb_name JOIN dnb_meta AS m ON m.id = dnb_meta_id
     WHERE m.dnb_id = record.dnb_id) AS n_variants
FROM first_records AS record ANTI JOIN (
    SELECT dnb_id FROM resolve_cited_identifiers SEMI JOIN gaz_meta USING (gaz_id)
    UNION SELECT dnb_id FROM link_by_geonames
    UNION SELECT dnb_id FROM link_by_name_key
) USING (dnb_id)
