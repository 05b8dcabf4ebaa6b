SELECT line_id, series, file_name, line, reason FROM ({{parsed_history_lines}}) WHERE reason IS NOT NULL
