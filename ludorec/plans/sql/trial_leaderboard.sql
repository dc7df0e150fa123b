WITH contending AS (SELECT * FROM $scored JOIN model_trials USING (trial_id)),
common AS (
    SELECT row_no, true AS shared FROM contending GROUP BY row_no
    HAVING count(*) = (SELECT count(DISTINCT trial_id) FROM contending))
SELECT *, CAST(row_number() OVER (ORDER BY round(mse, 9), trial_id) AS INT) AS place
FROM (SELECT trial_id, rank, reg_param, alpha, count(shared) AS n_common,
             avg((rating - prediction) ** 2) FILTER (shared) AS mse,
             avg(abs(rating - prediction)) FILTER (shared) AS mae
      FROM contending LEFT JOIN common USING (row_no)
      GROUP BY trial_id, rank, reg_param, alpha)
