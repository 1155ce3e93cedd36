-- The distinct preferred and variant names of each record, with their keys.
SELECT dnb_id, name, KEY(name) AS key FROM (
    SELECT dnb_id, pref_name AS name FROM dnb_meta
    UNION SELECT dnb_id, var_name FROM dnb_name JOIN dnb_meta ON dnb_meta.id = dnb_meta_id
)
