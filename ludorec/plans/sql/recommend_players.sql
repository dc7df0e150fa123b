SELECT trial_id, game_id,
       row_number() OVER (PARTITION BY trial_id, game_id ORDER BY prediction DESC, pub_id)::INT
           AS place,
       pub_id, prediction
FROM $unplayed
QUALIFY place <= 100
