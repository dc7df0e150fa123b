WITH payers AS (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS n
    FROM (SELECT DISTINCT pub_id, game_id FROM $training_ratings WHERE rating = 1))
SELECT a.game_id AS game_a, b.game_id AS game_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       n_both / (a.n + b.n - n_both) AS jaccard
FROM payers a JOIN payers b ON a.pub_id = b.pub_id AND a.game_id < b.game_id
GROUP BY a.game_id, b.game_id, a.n, b.n
