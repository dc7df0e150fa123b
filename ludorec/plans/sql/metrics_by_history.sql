SELECT trial_id, CASE WHEN n > 0 THEN CAST(2 ** floor(log2(n)) AS BIGINT) ELSE 0 END AS history_band,
       count(DISTINCT pub_id) AS n_players, count(*) AS n_scored,
       count(*) FILTER (rating = 1) AS n_positive, avg((rating - prediction) ** 2) AS mse
FROM $scored
LEFT JOIN (SELECT pub_id, count(DISTINCT game_id) AS n FROM game_plays GROUP BY pub_id) USING (pub_id)
GROUP BY trial_id, history_band
