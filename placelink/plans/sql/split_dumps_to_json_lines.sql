WITH elements AS (SELECT 'gaz' AS source, seq, raw FROM gaz_dump UNION ALL SELECT 'dnb', seq, raw FROM dnb_dump)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY seq) AS position,
    raw ->> '$."@id"' AS uri, len(list_distinct(json_keys(raw)))::INTEGER AS n_keys
FROM elements JOIN validate_dumps USING (source, seq) WHERE outcome != 'malformed'
