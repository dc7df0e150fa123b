SELECT trial_id, step, cut,
       count(*) FILTER (rating = 1 AND prediction > cut) AS tp,
       count(*) FILTER (rating = 0 AND prediction > cut) AS fp,
       count(*) FILTER (rating = 1 AND prediction <= cut) AS fn,
       count(*) FILTER (rating = 0 AND prediction <= cut) AS tn,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       fp / nullif(fp + tn, 0) AS fallout
FROM (SELECT *, step / 20 AS cut FROM (SELECT *, CAST(unnest(range(21)) AS INT) AS step FROM $scored))
GROUP BY trial_id, step, cut
