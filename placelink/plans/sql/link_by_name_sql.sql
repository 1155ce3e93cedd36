SELECT dnb_id, pref_name, gaz_id, pref_title FROM dnb_meta JOIN gaz_meta ON pref_name = pref_title
