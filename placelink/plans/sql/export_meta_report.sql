SELECT DISTINCT ON (dnb_id) * FROM enrich_preferred_matches ORDER BY jarow DESC, pref_name, gnd_id, pref_title
