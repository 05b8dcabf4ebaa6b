-- Both history tables as one.
SELECT 'demand' AS series, region, utc_ts, load_mw AS reading, NULL::INTEGER AS flag FROM demand_history
UNION ALL
SELECT 'temperature', region, utc_ts, temperature, flag FROM temperature_history
