WITH slots AS (
    SELECT region, utc_ts FROM forecast_runs
    UNION
    SELECT region, utc_ts FROM demand_real WHERE utc_ts = time_bucket(INTERVAL 15 MINUTE, utc_ts)
)
SELECT s.region, s.utc_ts, region_name, latitude, longitude, d.load_mw AS actual_mw, f.load_mw AS forecast_mw,
    f.load_mw - d.load_mw AS error_mw, 100 * abs(f.load_mw - d.load_mw) / nullif(abs(d.load_mw), 0) AS abs_pct_error
FROM slots s
LEFT JOIN demand_real d ON d.region = s.region AND d.utc_ts = s.utc_ts
LEFT JOIN ({{publish_latest_forecast}}) f ON f.region = s.region AND f.utc_ts = s.utc_ts
LEFT JOIN region_lookup l ON l.region::VARCHAR = s.region
