WITH RECURSIVE pointers AS (
    SELECT dnb_id, owl_gnd FROM first_records
    WHERE owl_gnd != dnb_id AND owl_gnd IN (SELECT dnb_id FROM dnb_meta)
), ending(dnb_id, final_id, hops) AS (
    SELECT dnb_id, dnb_id, 0::BIGINT FROM first_records ANTI JOIN pointers USING (dnb_id)
    UNION ALL SELECT pointers.dnb_id, final_id, hops + 1 FROM ending JOIN pointers ON owl_gnd = ending.dnb_id
)
SELECT dnb_id, final_id, hops, hops IS NULL AS endless FROM first_records LEFT JOIN ending USING (dnb_id)
