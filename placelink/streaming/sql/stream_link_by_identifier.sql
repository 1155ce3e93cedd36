SELECT gaz_id, dnb_id, min(cited.seq) AS gaz_seq, min(node.seq) AS dnb_seq
FROM delivered_place_rows AS cited JOIN parsed_records AS node ON dnb_id = value
WHERE table_name = 'gaz_ident_gnd' GROUP BY ALL
