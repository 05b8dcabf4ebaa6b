SELECT r.region, (floor((epoch_us(r.utc_ts) - epoch_us(start_ts)) / 900e6) + 1)::INTEGER AS lead_slot,
    count(*) AS scored_rows, avg(abs(load_pred - a.load_mw)) AS model_mae_mw,
    avg(abs(n.load_mw - a.load_mw)) AS naive_mae_mw, 1 - model_mae_mw / nullif(naive_mae_mw, 0) AS skill
FROM forecast_runs r
JOIN demand_real a ON a.region = r.region AND a.utc_ts = r.utc_ts
JOIN demand_real n ON n.region = r.region AND n.utc_ts = r.utc_ts - INTERVAL 24 HOUR
WHERE load_pred IS NOT NULL AND a.load_mw IS NOT NULL AND n.load_mw IS NOT NULL
GROUP BY r.region, lead_slot
