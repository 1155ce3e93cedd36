SELECT * FROM export_meta_report WHERE jarow >= 0.98 ORDER BY dnb_id LIMIT 1000
