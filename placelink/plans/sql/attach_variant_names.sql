SELECT (SELECT coalesce(max(id), 0) FROM dnb_name) + row_number() OVER (ORDER BY seq, pos) AS id,
    dnb_meta_id, var_name
FROM (SELECT seq, dnb_id, unnest(var_names) AS var_name, generate_subscripts(var_names, 1) AS pos
      FROM parsed_records)
JOIN (SELECT dnb_id, min(id) AS dnb_meta_id FROM grown_records GROUP BY ALL) USING (dnb_id)
