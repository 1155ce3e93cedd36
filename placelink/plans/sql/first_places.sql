SELECT * FROM gaz_meta QUALIFY id = min(id) OVER (PARTITION BY gaz_id)
