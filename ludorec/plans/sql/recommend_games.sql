SELECT trial_id, pub_id,
       row_number() OVER (PARTITION BY trial_id, pub_id ORDER BY prediction DESC, game_id)::INT
           AS place,
       game_id, prediction
FROM $unplayed
QUALIFY place <= 10
