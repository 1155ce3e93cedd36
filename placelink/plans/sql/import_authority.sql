SELECT (SELECT coalesce(max(id), 0) FROM dnb_meta) + row_number() OVER (ORDER BY seq) AS id,
    dnb_id, pref_name, owl_geonames, owl_gnd, owl_loc, owl_viaf, owl_wikidata, len(var_names) AS n_variants
FROM parsed_records WHERE outcome = 'accepted'
