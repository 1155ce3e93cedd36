SELECT * FROM dnb_meta QUALIFY id = min(id) OVER (PARTITION BY dnb_id)
