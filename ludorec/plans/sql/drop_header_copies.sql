SELECT line_id, file_name, line_text
FROM activity_lines
WHERE line_text <> (SELECT arg_min(line_text, line_id) FROM activity_lines)
