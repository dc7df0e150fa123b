SELECT *, n_lists / (SELECT nullif(count(*), 0) FROM player_factors WHERE trial_id = g.trial_id)
              AS list_share,
       (SELECT count(DISTINCT pub_id) FROM game_plays WHERE game_id = g.game_id) AS n_played
FROM (SELECT trial_id, game_id, count(place) AS n_lists, count(*) FILTER (place = 1) AS n_first
      FROM game_factors LEFT JOIN $recommend_games USING (trial_id, game_id)
      GROUP BY trial_id, game_id) g
