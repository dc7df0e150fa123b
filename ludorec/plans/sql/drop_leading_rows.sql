SELECT play_id, pub_id, game_id, rating FROM $row_index WHERE row_index >= 3000
