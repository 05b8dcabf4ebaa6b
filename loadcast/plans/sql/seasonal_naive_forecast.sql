WITH bounds AS ({{current_window}}),
usable AS (SELECT l.* FROM ({{slot_loads}}) l JOIN bounds ON utc_ts BETWEEN first_slot AND tick),
horizon AS (
    SELECT region,
        unnest((SELECT generate_series(tick + INTERVAL 15 MINUTE, last_slot, INTERVAL 15 MINUTE) FROM bounds)) AS utc_ts
    FROM (SELECT DISTINCT region FROM demand_real)
)
SELECT h.region, h.utc_ts, coalesce(s.load_mw, m.mean_mw) AS load_pred, s.utc_ts AS source_ts,
    CASE WHEN s.load_mw IS NOT NULL THEN 'same_slot' WHEN m.mean_mw IS NOT NULL THEN 'mean' ELSE 'none' END AS basis
FROM horizon h
LEFT JOIN (SELECT * FROM usable QUALIFY utc_ts = max(utc_ts) OVER (PARTITION BY region, utc_ts::TIME)) s
    ON s.region = h.region AND s.utc_ts::TIME = h.utc_ts::TIME
LEFT JOIN (SELECT region, avg(load_mw) AS mean_mw FROM usable GROUP BY region) m ON m.region = h.region
