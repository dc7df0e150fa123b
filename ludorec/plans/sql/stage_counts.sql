WITH ratings AS $line_ratings,
scorable AS (
    SELECT dataset, count(*) AS n
    FROM dataset_files JOIN ratings t ON t.input_path = test_path
    WHERE t.pub_id IN (SELECT pub_id FROM ratings WHERE input_path = train_path)
      AND t.game_id IN (SELECT game_id FROM ratings WHERE input_path = train_path)
    GROUP BY dataset, pub_id, game_id)
SELECT dataset,
       (SELECT count(*) FROM saving_lines WHERE input_path = train_path) AS train_lines,
       (SELECT count(*) FROM ratings WHERE input_path = train_path) AS train_ratings,
       (SELECT count(*) FROM saving_lines WHERE input_path = test_path) AS test_lines,
       (SELECT count(*) FROM ratings WHERE input_path = test_path) AS test_ratings,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM scorable WHERE dataset = d.dataset) AS predicted,
       (SELECT coalesce(sum(n * n), 0)::BIGINT FROM scorable WHERE dataset = d.dataset) AS joined
FROM dataset_files d
