SELECT play_id, pub_id, game_id, rating FROM $training_ratings
