WITH bounds AS ({{current_window}}), spine AS (
    SELECT region, unnest((SELECT generate_series(first_slot, last_slot, INTERVAL 15 MINUTE) FROM bounds)) AS utc_ts
    FROM (SELECT DISTINCT region FROM demand_history)
), weather AS (
    SELECT region, date_trunc('hour', utc_ts) AS hour_ts, first(temperature ORDER BY utc_ts) AS temperature
    FROM temperature_real JOIN bounds ON utc_ts BETWEEN first_slot AND last_slot
    GROUP BY ALL
), raw AS (
    SELECT s.region, s.utc_ts, d.load_mw, w.temperature
    FROM spine s
    LEFT JOIN demand_real d ON d.region = s.region AND d.utc_ts = s.utc_ts
    LEFT JOIN weather w ON w.region = s.region AND w.hour_ts = date_trunc('hour', s.utc_ts)
)
{{feature_rows}}
