WITH ratings AS (
    SELECT pub_id, game_id, rating, fold FROM $block_folds
    UNION ALL
    SELECT pub_id, game_id, rating, NULL FROM $training_ratings)
SELECT CAST(k AS INT) AS fold,
       (SELECT count(*) FROM ratings WHERE fold IS DISTINCT FROM k) AS n_train,
       (SELECT count(*) FROM ratings WHERE fold = k) AS n_test,
       (SELECT count(*) FROM ratings WHERE fold IS DISTINCT FROM k AND rating = 1)
           AS n_train_positive,
       (SELECT count(*) FROM ratings WHERE fold = k AND rating = 1) AS n_test_positive,
       (SELECT count(DISTINCT pub_id) FROM ratings WHERE fold IS DISTINCT FROM k) AS n_players,
       (SELECT count(DISTINCT game_id) FROM ratings WHERE fold IS DISTINCT FROM k) AS n_games,
       (SELECT count(*) FROM ratings
        WHERE fold = k
          AND pub_id IN (SELECT pub_id FROM ratings WHERE fold IS DISTINCT FROM k)
          AND game_id IN (SELECT game_id FROM ratings WHERE fold IS DISTINCT FROM k)) AS n_scorable
FROM range(4) folds(k)
