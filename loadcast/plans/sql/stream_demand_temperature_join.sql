WITH weather AS (
    SELECT * FROM ({{last_temperature_writes}})
    QUALIFY utc_ts = min(utc_ts) OVER (PARTITION BY region, date_trunc('hour', utc_ts))
)
SELECT d.region, d.utc_ts, d.load_mw, w.utc_ts AS temperature_ts, w.temperature, w.flag
FROM ({{last_demand_writes}}) d
LEFT JOIN weather w ON w.region = d.region AND date_trunc('hour', w.utc_ts) = date_trunc('hour', d.utc_ts)
