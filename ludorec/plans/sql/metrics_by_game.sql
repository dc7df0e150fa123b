SELECT trial_id, game_id, count(*) AS n_scored, avg((rating - prediction) ** 2) AS mse,
       count(*) FILTER (rating > 0 AND prediction > 0) AS tp,
       count(*) FILTER (rating <= 0 AND prediction > 0) AS fp,
       count(*) FILTER (rating > 0 AND prediction <= 0) AS fn,
       count(*) FILTER (rating <= 0 AND prediction <= 0) AS tn,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
FROM $scored
GROUP BY trial_id, game_id
