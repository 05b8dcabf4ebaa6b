SELECT utc_ts, region, reading AS load_mw FROM ({{parsed_history_lines}}) WHERE reason IS NULL AND series = 'demand'
