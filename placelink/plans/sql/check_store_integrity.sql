SELECT table_name, id, 'no_value' AS problem FROM stored_rows WHERE coalesce(value, '') = ''
UNION ALL
SELECT table_name, id, 'repeated_key' FROM stored_rows WHERE table_name LIKE '%meta'
QUALIFY id > min(id) OVER (PARTITION BY table_name, owner)
UNION ALL
SELECT table_name, id, 'orphan' FROM stored_rows
WHERE table_name LIKE 'gaz%' AND owner NOT IN (SELECT gaz_id::VARCHAR FROM gaz_meta)
   OR table_name IN ('dnb_name', 'dnb_old_auth') AND owner NOT IN (SELECT id::VARCHAR FROM dnb_meta)
