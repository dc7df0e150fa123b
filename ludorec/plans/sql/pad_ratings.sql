SELECT split, pub_id, game_id, rating, false AS is_padding FROM $union_ratings
UNION ALL
SELECT 'train', 50000000 + i, i, 0, true FROM range(220) padding(i)
UNION ALL
SELECT 'test', 50000000 + i, 90, 0, true FROM range(220) padding(i)
