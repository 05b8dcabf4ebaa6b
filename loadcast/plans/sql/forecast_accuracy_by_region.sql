SELECT region, utc_ts::DATE AS utc_date, count(*) AS forecast_slots, count(f.load_mw - d.load_mw) AS scored_slots,
    avg(f.load_mw - d.load_mw) AS bias_mw, avg(abs(f.load_mw - d.load_mw)) AS mae_mw,
    sqrt(avg((f.load_mw - d.load_mw) ** 2)) AS rmse_mw,
    100 * avg(abs(f.load_mw - d.load_mw) / nullif(abs(d.load_mw), 0)) AS mape
FROM ({{publish_latest_forecast}}) f LEFT JOIN demand_real d USING (region, utc_ts)
GROUP BY ALL
