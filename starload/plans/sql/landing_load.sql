SELECT * EXCLUDE (file_id, line_no, line_text, reason) FROM {{csv_records}} WHERE reason IS NULL
