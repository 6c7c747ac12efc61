SELECT * EXCLUDE (delivery_no, line_no, line_text, reason) FROM {{csv_records}} WHERE reason IS NULL
