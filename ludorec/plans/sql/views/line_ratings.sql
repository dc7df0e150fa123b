-- The valid saving lines, with their 0/1 rating.
SELECT line_id, input_path, pub_id, game_id, amount,
       CAST(amount >= 1000 AND NOT isnan(amount) AS DOUBLE) AS rating
FROM $saving_fields
WHERE pub_id IS NOT NULL AND game_id IS NOT NULL AND amount IS NOT NULL
