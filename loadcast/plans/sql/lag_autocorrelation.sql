WITH loads AS ({{slot_loads}})
SELECT b.region, lag_slots, count(a.load_mw) AS pair_count,
    CASE WHEN count(DISTINCT a.load_mw) > 1 AND count(DISTINCT b.load_mw) FILTER (a.load_mw IS NOT NULL) > 1
        THEN corr(a.load_mw, b.load_mw) END AS correlation,
    avg(abs(b.load_mw - a.load_mw)) AS mean_abs_change_mw
FROM (SELECT *, unnest([24, 25, 26, 27, 28, 31, 36, 40, 48, 72, 96]) AS lag_slots FROM loads) b
LEFT JOIN loads a ON a.region = b.region AND a.utc_ts = b.utc_ts - lag_slots * INTERVAL 15 MINUTE
GROUP BY b.region, lag_slots
