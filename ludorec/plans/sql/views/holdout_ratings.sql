-- The complete holdout reports, with their 0/1 rating.
-- NaN is told by its text, because DuckDB folds isnan() to false from Parquet statistics.
SELECT play_id, pub_id, game_id,
       CAST(saving >= 1000 AND CAST(saving AS VARCHAR) NOT LIKE '%nan' AS DOUBLE) AS rating,
       updated_at
FROM holdout_plays
WHERE pub_id IS NOT NULL AND game_id IS NOT NULL AND saving IS NOT NULL
