SELECT utc_ts, region, reading AS temperature, flag
FROM ({{parsed_history_lines}})
WHERE reason IS NULL AND series = 'temperature'
