WITH loads AS ({{slot_loads}}), ramps AS (
    SELECT b.region, b.utc_ts, a.load_mw AS from_mw, b.load_mw AS to_mw, round(b.load_mw - a.load_mw, 6) AS change_mw
    FROM loads a JOIN loads b ON b.region = a.region AND b.utc_ts = a.utc_ts + INTERVAL 1 HOUR
)
SELECT region, CASE WHEN change_mw > 0 THEN 'up' ELSE 'down' END AS direction,
    (row_number() OVER (PARTITION BY region, change_mw > 0 ORDER BY abs(change_mw) DESC, utc_ts))::INTEGER AS ramp_rank,
    utc_ts, from_mw, to_mw, change_mw
FROM ramps
WHERE change_mw <> 0
QUALIFY ramp_rank <= 10
