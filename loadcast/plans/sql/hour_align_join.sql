SELECT t.region, t.utc_ts AS temperature_ts, d.utc_ts AS demand_ts, d.load_mw, t.temperature, t.flag
FROM temperature_real t
LEFT JOIN demand_real d ON d.region = t.region AND date_trunc('hour', d.utc_ts) = date_trunc('hour', t.utc_ts)
