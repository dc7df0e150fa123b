SELECT trial_id, row_number() OVER (PARTITION BY trial_id ORDER BY pub_id, game_id, rating) AS place,
       pub_id, game_id, rating, prediction
FROM $scored
