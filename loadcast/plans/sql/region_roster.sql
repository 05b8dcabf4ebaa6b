WITH regions AS (
    SELECT region FROM demand_real UNION SELECT region FROM temperature_real
    UNION SELECT region FROM demand_history UNION SELECT region::VARCHAR FROM region_lookup
)
SELECT r.region, region_name, latitude, longitude, l.region IS NOT NULL AS is_listed,
    r.region IN (SELECT region FROM demand_history) AS is_forecast,
    coalesce(d.row_count, 0) AS demand_rows, d.latest AS last_demand_ts, t.latest AS last_temperature_ts,
    (epoch_us((SELECT max(utc_ts) FROM demand_real)) - epoch_us(d.latest)) // 60000000 AS minutes_behind
FROM regions r
LEFT JOIN region_lookup l ON l.region::VARCHAR = r.region
LEFT JOIN (SELECT region, count(*) AS row_count, max(utc_ts) AS latest FROM demand_real GROUP BY region) d
    ON d.region = r.region
LEFT JOIN (SELECT region, max(utc_ts) AS latest FROM temperature_real GROUP BY region) t ON t.region = r.region
