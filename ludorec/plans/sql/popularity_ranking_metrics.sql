WITH popularity AS (
    SELECT game_id, count(DISTINCT pub_id) AS n_payers
    FROM $training_ratings
    WHERE rating = 1
    GROUP BY game_id),
relevant AS (
    SELECT DISTINCT pub_id, game_id
    FROM $holdout_ratings ANTI JOIN game_plays USING (pub_id, game_id)
    WHERE rating = 1),
lists AS (
    SELECT pub_id, game_id,
           row_number() OVER (PARTITION BY pub_id ORDER BY n_payers DESC, game_id) AS place
    FROM (SELECT pub_id, unnest((SELECT list(popularity) FROM popularity), recursive := true)
          FROM (SELECT DISTINCT pub_id FROM relevant))
    ANTI JOIN game_plays USING (pub_id, game_id)
    QUALIFY place <= 10),
players AS (
    SELECT count(*) AS n_relevant, count(place) AS hits,
           coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM relevant LEFT JOIN lists USING (pub_id, game_id)
    GROUP BY pub_id)
SELECT count(*) AS n_players, avg(least(hits, 1)) AS hit_rate,
       avg(hits / 10) AS precision_at_10, avg(hits / n_relevant) AS recall_at_10,
       avg(gain / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least(10, n_relevant))]))
           AS ndcg_at_10
FROM players
HAVING count(*) > 0
