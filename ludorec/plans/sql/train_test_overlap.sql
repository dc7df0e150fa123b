SELECT dataset, pub_id, game_id,
       count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'test') AS n_test,
       count(DISTINCT rating) = 2 AS conflicting
FROM $load_datasets
GROUP BY dataset, pub_id, game_id
HAVING count(DISTINCT split) = 2
