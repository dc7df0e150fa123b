-- Each holdout rating, numbered, once per trial that has both of its vectors.
SELECT trial_id, h.*,
       list_dot_product(CAST(p.features AS DOUBLE[]), CAST(g.features AS DOUBLE[])) AS prediction
FROM (SELECT *, row_number() OVER (ORDER BY play_id) AS row_no FROM $holdout_ratings) h
JOIN player_factors p USING (pub_id)
JOIN game_factors g USING (trial_id, game_id)
