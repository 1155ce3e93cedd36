SELECT (SELECT coalesce(max(id), 0) FROM dnb_old_auth) + row_number() OVER (ORDER BY seq, pos) AS id,
    dnb_meta_id, number,
    if(number[1] = '(' AND strpos(number, ')') > 2, number[2:strpos(number, ')') - 1], NULL) AS prefix,
    number[length(prefix) + 3:] AS gnd_id
FROM (SELECT seq, dnb_id, unnest(old_numbers) AS number, generate_subscripts(old_numbers, 1) AS pos
      FROM parsed_records)
JOIN (SELECT dnb_id, min(id) AS dnb_meta_id FROM grown_records GROUP BY ALL) USING (dnb_id)
