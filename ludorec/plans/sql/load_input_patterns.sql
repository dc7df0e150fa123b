SELECT input_name, input_path, file_name, pub_id, game_id, rating
FROM $line_ratings
JOIN saving_lines USING (line_id, input_path)
JOIN (VALUES ('history', 'exports/web/train'),
             ('history', 'exports/retired'),
             ('tests', 'exports/web/test_[^/]*'),
             ('mixed', 'exports/[^/]*/(train|test_broad)/saving-[^/]{4}[02468]\.txt'),
             ('mixed', 'exports/web/test_broad')) AS patterns (input_name, pattern)
  ON regexp_full_match(input_path || '/' || file_name, pattern || '(/.*)?')
