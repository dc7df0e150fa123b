SELECT play_id, pub_id, game_id, rating,
       if(CAST('0x' || left(md5(concat_ws(':', 42, pub_id, game_id)), 8) AS BIGINT) % 1000 < 200,
          'test', 'train') AS split
FROM $training_ratings
