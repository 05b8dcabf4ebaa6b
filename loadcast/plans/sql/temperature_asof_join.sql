SELECT d.region, d.utc_ts, d.load_mw,
    CASE WHEN t.utc_ts >= d.utc_ts - INTERVAL 3 HOUR THEN t.utc_ts END AS temperature_ts,
    CASE WHEN t.utc_ts >= d.utc_ts - INTERVAL 3 HOUR THEN t.temperature END AS temperature
FROM demand_real d
ASOF LEFT JOIN (SELECT * FROM temperature_real WHERE temperature IS NOT NULL) t
    ON d.region = t.region AND d.utc_ts >= t.utc_ts
