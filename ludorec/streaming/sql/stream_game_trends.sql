SELECT game_id, CAST(updated_at AS DATE) - CAST(days_before AS INT) AS window_start,
       count(*) AS n_ratings, count(*) FILTER (rating = 1) AS n_positive,
       n_positive / n_ratings AS positive_share
FROM (SELECT *, unnest(range(7)) AS days_before FROM (SELECT DISTINCT * FROM $training_ratings))
WHERE updated_at IS NOT NULL
GROUP BY game_id, window_start
