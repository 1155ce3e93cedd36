SELECT dnb_id, seq, modified_at, pref_name, owl_geonames, owl_gnd, owl_loc, owl_viaf, owl_wikidata, n_versions
FROM latest_records
