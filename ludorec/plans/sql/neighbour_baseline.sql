WITH split AS (
    SELECT *, CAST('0x' || left(md5(concat_ws(':', 42, user_id, title_id)), 8) AS BIGINT) % 1000 < 200
              AS is_test
    FROM $parse_star_ratings
), train AS (
    SELECT user_id, title_id, avg(avg(rating)) OVER (PARTITION BY user_id) AS mean,
           avg(rating) - mean AS deviation
    FROM split WHERE NOT is_test GROUP BY user_id, title_id
), lengths AS (
    SELECT title_id, sqrt(sum(deviation * deviation)) AS length
    FROM train GROUP BY title_id HAVING length >= 1e-9
), cosines AS (
    SELECT a.title_id, b.title_id AS other_id,
           round(sum(a.deviation * b.deviation) / (la.length * lb.length), 9) AS similarity
    FROM train a JOIN train b USING (user_id)
    JOIN lengths la ON la.title_id = a.title_id JOIN lengths lb ON lb.title_id = b.title_id
    GROUP BY a.title_id, b.title_id, la.length, lb.length
), neighbours AS (
    SELECT line_id, similarity, deviation
    FROM split JOIN cosines USING (title_id)
    JOIN train ON train.user_id = split.user_id AND train.title_id = other_id
    WHERE is_test AND similarity > 0
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY similarity DESC, other_id) <= 20
)
SELECT line_id, user_id, title_id, rating, CAST(count(similarity) AS INT) AS n_neighbours,
       mean + coalesce(sum(similarity * deviation) / sum(similarity), 0) AS prediction
FROM split JOIN (SELECT DISTINCT user_id, mean FROM train) USING (user_id)
LEFT JOIN neighbours USING (line_id)
WHERE is_test GROUP BY line_id, user_id, title_id, rating, mean
