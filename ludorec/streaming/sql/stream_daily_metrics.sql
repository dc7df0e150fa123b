SELECT trial_id, CAST(updated_at AS DATE) AS "day", count(*) AS n_scored,
       avg((rating - prediction) ** 2) AS mse,
       count(*) FILTER (rating > 0 AND prediction > 0) AS tp,
       count(*) FILTER (rating <= 0 AND prediction > 0) AS fp,
       count(*) FILTER (rating > 0 AND prediction <= 0) AS fn,
       count(*) FILTER (rating <= 0 AND prediction <= 0) AS tn
FROM $scored
WHERE updated_at IS NOT NULL
GROUP BY trial_id, "day"
