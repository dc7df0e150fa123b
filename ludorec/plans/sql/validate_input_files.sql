SELECT input_path, file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'short') AS n_short,
       count(*) FILTER (status = 'bad_amount') AS n_bad_amount,
       count(*) FILTER (status = 'bad_id') AS n_bad_id,
       count(*) FILTER (status = 'valid') AS n_valid,
       min(line_id) FILTER (status = 'bad_id') AS first_bad_id_line,
       n_bad_id = 0 AS strict_ok
FROM (SELECT *, CASE WHEN is_short THEN 'short'
                     WHEN amount IS NULL THEN 'bad_amount'
                     WHEN pub_id IS NULL OR game_id IS NULL THEN 'bad_id'
                     ELSE 'valid' END AS status
      FROM $saving_fields)
GROUP BY input_path, file_name
