SELECT row_number() OVER (ORDER BY dnb_id, id) AS position, dnb_id, pref_name, owl_gnd
FROM dnb_meta QUALIFY position <= 2000
