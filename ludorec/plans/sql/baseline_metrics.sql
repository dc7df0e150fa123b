WITH train AS $training_ratings,
guesses AS (
    SELECT rating, by_player, by_game, (SELECT avg(rating) FROM train) AS overall
    FROM $holdout_ratings
    LEFT JOIN (SELECT pub_id, avg(rating) AS by_player FROM train GROUP BY pub_id) USING (pub_id)
    LEFT JOIN (SELECT game_id, avg(rating) AS by_game FROM train GROUP BY game_id) USING (game_id))
SELECT 'global' AS baseline, count(*) AS n_test, 0 AS n_fallback, avg((rating - overall) ** 2) AS mse
FROM guesses
UNION ALL
SELECT 'player', count(*), count(*) - count(by_player),
       avg((rating - coalesce(by_player, overall)) ** 2)
FROM guesses
UNION ALL
SELECT 'game', count(*), count(*) - count(by_game), avg((rating - coalesce(by_game, overall)) ** 2)
FROM guesses
