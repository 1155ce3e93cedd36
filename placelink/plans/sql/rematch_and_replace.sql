SELECT * FROM stored_matches WHERE jarow >= 0.98
