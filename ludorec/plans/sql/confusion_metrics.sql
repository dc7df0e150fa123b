SELECT *, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       fp / nullif(fp + tn, 0) AS fallout, recall AS sensitivity,
       tn / nullif(fp + tn, 0) AS specificity,
       2 * "precision" * recall / nullif("precision" + recall, 0) AS f
FROM (SELECT trial_id,
             count(*) FILTER (rating > 0 AND prediction > 0) AS tp,
             count(*) FILTER (rating <= 0 AND prediction > 0) AS fp,
             count(*) FILTER (rating > 0 AND prediction <= 0) AS fn,
             count(*) FILTER (rating <= 0 AND prediction <= 0) AS tn
      FROM model_trials LEFT JOIN $scored USING (trial_id)
      GROUP BY trial_id)
