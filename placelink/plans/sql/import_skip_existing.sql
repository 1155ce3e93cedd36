WITH delivered AS (
    SELECT 'gaz' AS source, gaz_id::VARCHAR AS entry_id, seq, pref_title AS name, len(names) AS n_names
    FROM parsed_places
    UNION ALL SELECT 'dnb', dnb_id, seq, pref_name, len(var_names) FROM parsed_records
), kept AS (
    SELECT * FROM delivered ANTI JOIN stored_rows ON table_name = source || '_meta' AND owner = entry_id
    WHERE entry_id IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY source, entry_id)
)
SELECT source, entry_id, seq,
    (SELECT coalesce(max(id), 0) FROM stored_rows WHERE table_name = source || '_meta')
        + row_number() OVER (PARTITION BY source ORDER BY seq) AS id,
    name, coalesce(n_names, 0) AS n_names
FROM kept
