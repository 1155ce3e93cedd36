SELECT * FROM match_variant_names WHERE jarow >= 0.9
