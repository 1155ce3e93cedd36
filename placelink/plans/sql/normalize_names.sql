SELECT table_name, id, KEY(value) AS name_key
FROM stored_rows WHERE table_name IN ('dnb_meta', 'dnb_name', 'gaz_meta', 'gaz_name')
