SELECT row_index, play_id, pub_id, game_id, rating,
       CASE WHEN row_index < 4 * block THEN CAST(row_index // block AS INT) END AS fold
FROM (SELECT *, row_number() OVER (ORDER BY play_id) - 1 AS row_index, count(*) OVER () // 4 AS block
      FROM $holdout_ratings)
