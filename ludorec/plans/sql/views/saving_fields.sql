-- Every saving line with its typed fields (null where unreadable) and whether it is too short.
SELECT line_id, input_path, file_name,
       len(string_split(rtrim(line_text, ','), ',')) < 3 AS is_short,
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INT) END AS pub_id,
       CASE WHEN regexp_full_match(game, '[+-]?[0-9]+') THEN TRY_CAST(game AS INT) END AS game_id,
       CASE WHEN regexp_full_match(saving, '[+-]?(NaN|Infinity)') THEN CAST(saving AS DOUBLE)
            WHEN regexp_full_match(saving, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
            THEN CAST(rtrim(saving, 'dDfF') AS DOUBLE) END AS amount
FROM (SELECT *, string_split(line_text, ',') AS f, replace(f[2], '"', '') AS game,
             regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS saving
      FROM saving_lines)
