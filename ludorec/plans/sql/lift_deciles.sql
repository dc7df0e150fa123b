SELECT *, (n_positive / n_rows) / nullif(sum(n_positive) OVER trial / sum(n_rows) OVER trial, 0)
              AS lift,
       sum(n_positive) OVER (trial ORDER BY decile) / nullif(sum(n_positive) OVER trial, 0) AS gain
FROM (SELECT trial_id, CAST(10 * i // n + 1 AS INT) AS decile, count(*) AS n_rows,
             count(*) FILTER (rating = 1) AS n_positive, avg(prediction) AS mean_prediction
      FROM (SELECT *, count(*) OVER (PARTITION BY trial_id) AS n,
                   row_number() OVER (PARTITION BY trial_id ORDER BY prediction DESC, play_id) - 1 AS i
            FROM $scored)
      GROUP BY trial_id, decile)
WINDOW trial AS (PARTITION BY trial_id)
