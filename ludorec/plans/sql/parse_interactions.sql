SELECT line_id, pub_id, game_id, amount FROM $line_ratings
