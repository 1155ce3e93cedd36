WITH claims AS (
    SELECT owl_gnd AS gnd_id, dnb_id FROM dnb_meta
    UNION SELECT gnd_id, dnb_id FROM dnb_old_auth JOIN dnb_meta ON dnb_meta.id = dnb_meta_id
)
SELECT id, gaz_id, gnd_id,
    CASE WHEN coalesce(gnd_id, '') = '' THEN 'blank' WHEN is_current THEN 'current'
         WHEN n_claims = 1 THEN 'superseded' WHEN n_claims > 1 THEN 'ambiguous' ELSE 'unknown' END AS status,
    CASE status WHEN 'current' THEN gnd_id WHEN 'superseded' THEN claimant END AS dnb_id
FROM gaz_ident_gnd
LEFT JOIN (SELECT DISTINCT dnb_id AS gnd_id, true AS is_current FROM dnb_meta) USING (gnd_id)
LEFT JOIN (SELECT gnd_id, count(*) AS n_claims, min(dnb_id) AS claimant FROM claims GROUP BY ALL) USING (gnd_id)
