-- dnb_meta after an import of dnb_dump.
SELECT id, dnb_id, pref_name, false AS is_new FROM dnb_meta
UNION ALL SELECT id, dnb_id, pref_name, true FROM import_authority
