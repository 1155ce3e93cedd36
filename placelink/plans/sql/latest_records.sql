-- The latest accepted node of each record.
SELECT *, count(*) OVER (PARTITION BY dnb_id) AS n_versions
FROM parsed_records WHERE outcome = 'accepted'
QUALIFY row_number() OVER (PARTITION BY dnb_id ORDER BY modified_at DESC NULLS LAST, seq DESC) = 1
