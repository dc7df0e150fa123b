WITH ratings AS $union_ratings,
pairs AS (SELECT split, count(*) AS n, count(DISTINCT rating) AS kinds
          FROM ratings GROUP BY split, pub_id, game_id),
players AS (SELECT split, count(*) AS n, max(rating) AS best FROM ratings GROUP BY split, pub_id),
games AS (SELECT split, count(*) AS n FROM ratings GROUP BY split, game_id),
sizes AS (
    SELECT side AS split,
           (SELECT count(*) FROM ratings WHERE split = side) AS n_ratings,
           (SELECT count(*) FROM ratings WHERE split = side AND rating = 1) AS n_positive,
           (SELECT count(*) FROM players WHERE split = side) AS n_players,
           (SELECT count(*) FROM games WHERE split = side) AS n_games,
           (SELECT count(*) FROM pairs WHERE split = side) AS n_pairs
    FROM (VALUES ('train'), ('test')) sides(side))
SELECT *, n_pairs / nullif(n_players * n_games, 0) AS density,
       (SELECT count(*) FROM pairs WHERE split = s.split AND n > 1) AS n_repeated_pairs,
       (SELECT count(*) FROM pairs WHERE split = s.split AND kinds = 2) AS n_conflicting_pairs,
       (SELECT count(*) FROM players WHERE split = s.split AND best = 0) AS n_zero_players,
       (SELECT coalesce(max(n), 0) FROM players WHERE split = s.split) AS max_player_ratings,
       (SELECT coalesce(max(n), 0) FROM games WHERE split = s.split) AS max_game_ratings
FROM sizes s
