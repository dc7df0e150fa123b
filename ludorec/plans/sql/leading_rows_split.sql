SELECT play_id, pub_id, game_id, rating, if(row_index < 3000, 'test', 'train') AS split
FROM $row_index
