SELECT pair_id, SCORE(record_key, place_key) AS jarow FROM keyed_proposals
