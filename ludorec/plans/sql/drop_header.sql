SELECT line_id, input_path, line_text
FROM saving_lines
QUALIFY line_id > min(line_id) OVER (PARTITION BY input_path)
