SELECT region, utc_ts, f.load_mw AS forecast_mw, w.load_mw AS actual_mw, f.load_mw - w.load_mw AS error_mw, write_id
FROM ({{publish_latest_forecast}}) f JOIN ({{last_demand_writes}}) w USING (region, utc_ts)
WHERE abs(f.load_mw - w.load_mw) > 0.05 * abs(w.load_mw)
