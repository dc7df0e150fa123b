SELECT line_id, f[1] AS pub_text, f[2] AS game_text, f[3] AS saving_text
FROM (SELECT line_id, string_split(line_text, ',') AS f FROM saving_lines)
WHERE regexp_full_match(f[1] || f[2] || f[3], '\p{Nd}*')
