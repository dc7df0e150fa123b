SELECT dataset, split, pub_id, game_id, rating
FROM (SELECT dataset, 'train' AS split, train_path AS input_path FROM dataset_files
      UNION ALL
      SELECT dataset, 'test', test_path FROM dataset_files)
JOIN $line_ratings USING (input_path)
