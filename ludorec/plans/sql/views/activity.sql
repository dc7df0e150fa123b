-- The valid activity lines: four integers, and not the header's text.
SELECT line_id, CAST(f[1] AS INT) AS pub_id, CAST(f[2] AS INT) AS game_id,
       CAST(f[3] AS INT) AS login_days, CAST(f[4] AS INT) AS saving
FROM (SELECT line_id, string_split(rtrim(line_text, ','), ',') AS f FROM $drop_header_copies)
WHERE len(f) = 4
  AND list_bool_and([regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INT) IS NOT NULL
                     FOR x IN f])
