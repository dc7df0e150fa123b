SELECT line_id, CAST(f[1] AS INT) AS pub_id, CAST(game AS INT) AS game_id, f[3] AS gender,
       f[4] AS theme, f[5] AS style, f[6] AS community, f[7] AS type1, f[8] AS type2, f[9] AS mobile,
       CAST(amount >= 1000 AND NOT isnan(amount) AS DOUBLE) AS rating
FROM (SELECT line_id, string_split(rtrim(line_text, ','), ',') AS f, replace(f[2], '"', '') AS game,
             regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS saving,
             TRY_CAST(rtrim(saving, 'dDfF') AS DOUBLE) AS amount
      FROM wide_lines)
WHERE len(f) = 10
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INT) IS NOT NULL
  AND regexp_full_match(game, '[+-]?[0-9]+') AND TRY_CAST(game AS INT) IS NOT NULL
  AND regexp_full_match(saving,
                        '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)')
