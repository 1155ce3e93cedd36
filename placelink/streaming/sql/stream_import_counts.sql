SELECT source, make_timestamp(epoch_us(modified_at))::DATE AS day, outcome,
    count(*) AS n, min(seq) AS first_seq, max(seq) AS last_seq
FROM (
    SELECT 'gaz' AS source, seq, modified_at, outcome FROM parsed_places
    UNION ALL SELECT 'dnb', seq, modified_at, outcome FROM parsed_records
) GROUP BY ALL
