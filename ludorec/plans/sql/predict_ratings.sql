SELECT trial_id, play_id, pub_id, game_id, rating, prediction FROM $scored
