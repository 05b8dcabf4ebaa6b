WITH loaded AS (SELECT * FROM ({{parsed_history_lines}}) WHERE reason IS NULL)
SELECT series, region,
    utc_ts + (CASE series WHEN 'demand' THEN TIMESTAMP '2024-03-12 12:30:00' ELSE TIMESTAMP '2024-03-12 18:00:00' END
        - date_trunc('minute', max(utc_ts) OVER (PARTITION BY series))) AS utc_ts,
    reading, flag, region IN (SELECT region FROM loaded WHERE series = 'demand') AS is_forecast
FROM loaded
