SELECT input_path, file_name,
       row_number() OVER (PARTITION BY input_path, file_name ORDER BY line_id) AS line_no, line_text
FROM saving_lines
