SELECT line_id, input_path, pub_id, game_id, rating FROM $line_ratings
