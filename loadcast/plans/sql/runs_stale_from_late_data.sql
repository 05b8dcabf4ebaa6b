WITH cycles AS (
    SELECT region, utc_ts AS start_ts, utc_ts - INTERVAL 15 MINUTE AS tick, max(run_ts) AS built_ts
    FROM run_logs
    WHERE step = 1 AND success_flag = 0
    GROUP BY ALL
)
SELECT c.region, start_ts, built_ts, count(DISTINCT write_id) AS late_writes, count(DISTINCT w.utc_ts) AS slots_changed,
    min(received_at) AS stale_since
FROM cycles c
JOIN demand_feed w ON w.region = c.region AND w.utc_ts BETWEEN tick - INTERVAL 1 YEAR AND tick
    AND received_at > built_ts
WHERE w.utc_ts = time_bucket(INTERVAL 15 MINUTE, w.utc_ts)
GROUP BY ALL
