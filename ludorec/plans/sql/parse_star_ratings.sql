SELECT line_id, CAST(f[1] AS INT) AS user_id, CAST(f[2] AS INT) AS title_id, rating
FROM (SELECT line_id, string_split(line_text, '::') AS f,
             regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS stars,
             TRY_CAST(rtrim(stars, 'dDfF') AS DOUBLE) AS rating
      FROM star_lines)
WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INT) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INT) IS NOT NULL
  AND regexp_full_match(stars, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
  AND isfinite(rating)
