-- Each place's candidates with its highest score.
SELECT * FROM name_candidates QUALIFY jarow = max(jarow) OVER (PARTITION BY gaz_id)
