SELECT trial_id, play_id, pub_id, game_id, rating, prediction
FROM $holdout_ratings
JOIN (SELECT trial_id, pub_id, game_id, prediction FROM $scored) USING (pub_id, game_id)
