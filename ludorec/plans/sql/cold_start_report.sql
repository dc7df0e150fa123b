WITH train AS $training_ratings
SELECT status, count(rating) AS n_rows, count(*) FILTER (rating = 1) AS n_positive,
       count(DISTINCT pub_id) AS n_players, count(DISTINCT game_id) AS n_games
FROM (VALUES ('warm', true, true), ('new_player', false, true),
             ('new_game', true, false), ('both_new', false, false))
     statuses(status, player_known, game_known)
LEFT JOIN (SELECT *, pub_id IN (SELECT pub_id FROM train) AS player_known,
                  game_id IN (SELECT game_id FROM train) AS game_known
           FROM $holdout_ratings) USING (player_known, game_known)
GROUP BY status
