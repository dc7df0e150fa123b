SELECT measure, CAST(k AS INT) AS k, cut_position, cut
FROM (SELECT measure, cut, count(*) OVER (PARTITION BY measure) AS n,
             row_number() OVER (PARTITION BY measure ORDER BY cut) AS cut_position
      FROM $activity UNPIVOT (cut FOR measure IN (login_days, saving)))
JOIN range(1, 5) ks(k) ON cut_position = k * (n // 5)
