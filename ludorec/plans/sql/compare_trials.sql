WITH outcomes AS (
    SELECT trial_id, row_no, (rating - prediction) ** 2 AS error,
           (rating > 0) = (prediction > 0) AS is_right
    FROM $scored)
SELECT a.trial_id AS trial_a, b.trial_id AS trial_b, count(*) AS n_common,
       avg(a.error - b.error) AS mean_diff,
       stddev_samp(a.error - b.error) / sqrt(count(*)) AS std_error,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b_right
FROM outcomes a JOIN outcomes b ON a.row_no = b.row_no AND a.trial_id < b.trial_id
GROUP BY trial_a, trial_b
