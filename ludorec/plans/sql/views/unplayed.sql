-- Every trial's prediction for every player and game without a training report.
SELECT trial_id, pub_id, game_id,
       list_dot_product(CAST(p.features AS DOUBLE[]), CAST(g.features AS DOUBLE[])) AS prediction
FROM player_factors p
JOIN game_factors g USING (trial_id)
ANTI JOIN game_plays USING (pub_id, game_id)
