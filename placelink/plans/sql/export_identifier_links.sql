SELECT dnb_id, owl_gnd AS dnb_owl_gnd, pref_name AS dnb_name, gnd_id AS gaz_gnd_id, pref_title AS gaz_name
FROM gaz_ident_gnd JOIN gaz_meta USING (gaz_id) JOIN dnb_meta ON dnb_id = gnd_id
