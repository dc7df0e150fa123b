SELECT 'train' AS split, play_id, pub_id, game_id, rating FROM $training_ratings
UNION ALL
SELECT 'test', play_id, pub_id, game_id, rating FROM $holdout_ratings
