-- The aligned, unfilled slots. Expects the relations `bounds`, `regions` and `demand`.
WITH weather AS (
    SELECT region, date_trunc('hour', utc_ts) AS hour_ts, temperature
    FROM temperature_real JOIN bounds ON utc_ts BETWEEN first_slot AND last_slot
), spine AS (
    SELECT region, unnest((SELECT generate_series(first_slot, last_slot, INTERVAL 15 MINUTE) FROM bounds)) AS utc_ts
    FROM regions
    WHERE region NOT IN (SELECT region FROM weather GROUP BY region, hour_ts HAVING count(*) > 1)
)
SELECT s.region, s.utc_ts,
    CASE WHEN w.region IS NOT NULL THEN d.load_mw END AS load_mw,
    CASE WHEN d.region IS NOT NULL OR s.utc_ts > (SELECT tick FROM bounds) THEN w.temperature END AS temperature
FROM spine s
LEFT JOIN (SELECT * FROM demand WHERE utc_ts <= (SELECT tick FROM bounds)) d
    ON d.region = s.region AND d.utc_ts = s.utc_ts
LEFT JOIN weather w ON w.region = s.region AND w.hour_ts = date_trunc('hour', s.utc_ts)
