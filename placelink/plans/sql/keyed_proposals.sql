SELECT *, KEY(record_name) AS record_key, KEY(place_name) AS place_key
FROM (SELECT DISTINCT * FROM candidate_pairs)
