SELECT *, 2 * tp / (2 * tp + fp + fn) AS f
FROM (SELECT DISTINCT trial_id, game_id, prediction AS min_prediction,
             count(*) FILTER (rating = 1) OVER flagged AS tp,
             count(*) FILTER (rating = 0) OVER flagged AS fp,
             count(*) FILTER (rating = 1) OVER (PARTITION BY trial_id, game_id) - tp AS fn
      FROM $scored
      WINDOW flagged AS (PARTITION BY trial_id, game_id ORDER BY prediction DESC))
WHERE tp + fn > 0
QUALIFY row_number() OVER (PARTITION BY trial_id, game_id ORDER BY f DESC, min_prediction DESC) = 1
