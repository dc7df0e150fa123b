SELECT trial_id, pub_id, game_id, rating, round(prediction, 4) + 0 AS prediction FROM $scored
