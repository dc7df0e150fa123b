SELECT trial_id, (SELECT count(*) FROM $holdout_ratings) AS n_test, count(prediction) AS n_scored,
       avg((rating - prediction) ** 2) AS mse
FROM model_trials LEFT JOIN $scored USING (trial_id)
GROUP BY trial_id
