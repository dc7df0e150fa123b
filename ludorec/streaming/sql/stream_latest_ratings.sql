SELECT pub_id, game_id, play_id, rating
FROM $training_ratings
QUALIFY row_number() OVER (PARTITION BY pub_id, game_id
                           ORDER BY updated_at DESC NULLS LAST, play_id DESC) = 1
