WITH cuts AS $quintile_cuts
SELECT *, saving_score + login_score / 100 AS rating
FROM (SELECT line_id, pub_id, game_id,
             (SELECT count(*)::INT FROM cuts WHERE measure = 'login_days' AND cut < login_days)
                 AS login_score,
             (SELECT count(*)::INT FROM cuts WHERE measure = 'saving' AND cut < saving)
                 AS saving_score
      FROM $activity)
