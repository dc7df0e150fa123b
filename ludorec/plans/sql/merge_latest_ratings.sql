WITH stored AS $stream_latest_ratings,
old AS (SELECT DISTINCT t.* FROM $training_ratings t SEMI JOIN stored USING (play_id)),
new AS (
    SELECT * FROM $holdout_ratings
    QUALIFY row_number() OVER (PARTITION BY pub_id, game_id
                               ORDER BY updated_at DESC NULLS LAST, play_id DESC) = 1),
decided AS (
    SELECT pub_id, game_id, old, new,
           CASE WHEN old.play_id IS NULL THEN 'inserted'
                WHEN new.play_id IS NULL THEN 'kept'
                WHEN coalesce(new.updated_at, '-infinity') < coalesce(old.updated_at, '-infinity')
                THEN 'kept'
                ELSE 'updated' END AS action
    FROM old FULL JOIN new USING (pub_id, game_id))
SELECT pub_id, game_id, if(action = 'kept', old.play_id, new.play_id) AS play_id,
       if(action = 'kept', old.rating, new.rating) AS rating, action
FROM decided
