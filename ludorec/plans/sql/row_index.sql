SELECT row_number() OVER (ORDER BY play_id) - 1 AS row_index, play_id, pub_id, game_id, rating
FROM $training_ratings
