WITH relevant AS (
    SELECT DISTINCT pub_id, game_id
    FROM $holdout_ratings ANTI JOIN game_plays USING (pub_id, game_id)
    WHERE rating = 1),
players AS (
    SELECT trial_id, count(*) AS n_relevant, count(place) AS hits,
           coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM player_factors
    JOIN relevant USING (pub_id)
    LEFT JOIN $recommend_games USING (trial_id, pub_id, game_id)
    GROUP BY trial_id, pub_id)
SELECT trial_id, count(*) AS n_players, avg(least(hits, 1)) AS hit_rate,
       avg(hits / 10) AS precision_at_10, avg(hits / n_relevant) AS recall_at_10,
       avg(gain / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least(10, n_relevant))]))
           AS ndcg_at_10
FROM players
GROUP BY trial_id
