SELECT 'gaz' AS source, seq, outcome, gaz_id::VARCHAR AS entry_id FROM parsed_places
UNION ALL SELECT 'dnb', seq, outcome, dnb_id FROM parsed_records
