-- The area follows from the rank sum of the positives (Mann and Whitney).
SELECT trial_id, count(*) FILTER (rating = 1) AS n_positive,
       count(*) FILTER (rating = 0) AS n_negative,
       (sum(mid_rank) FILTER (rating = 1) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc,
       avg(share_above) FILTER (rating = 1) AS average_precision
FROM (SELECT trial_id, rating, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
             avg(rating) OVER (PARTITION BY trial_id ORDER BY prediction DESC) AS share_above
      FROM $scored
      WINDOW rising AS (PARTITION BY trial_id ORDER BY prediction))
GROUP BY trial_id
