WITH games AS (
    SELECT trial_id, game_id, CAST(features AS DOUBLE[]) AS v, sqrt(list_dot_product(v, v)) AS norm
    FROM game_factors
    WHERE norm > 0)
SELECT trial_id, game_id,
       row_number() OVER (PARTITION BY trial_id, game_id
                          ORDER BY round(similarity, 9) DESC, other_game_id)::INT AS place,
       other_game_id, similarity
FROM (SELECT trial_id, a.game_id, b.game_id AS other_game_id,
             list_dot_product(a.v, b.v) / (a.norm * b.norm) AS similarity
      FROM games a JOIN games b USING (trial_id)
      WHERE a.game_id <> b.game_id)
QUALIFY place <= 10
