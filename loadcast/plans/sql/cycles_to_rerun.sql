WITH expected AS (
    SELECT region, unnest((
        SELECT generate_series(time_bucket(INTERVAL 15 MINUTE, min(utc_ts)), max(utc_ts), INTERVAL 15 MINUTE)
            FROM run_logs
    )) AS utc_ts
    FROM (SELECT DISTINCT region FROM demand_history)
), steps AS (
    SELECT region, utc_ts, step, count(run_ts) AS attempts, last(success_flag ORDER BY run_ts) AS flag,
        last(error_message ORDER BY run_ts) AS error_message,
        sum(count(run_ts)) OVER (PARTITION BY region, utc_ts) AS cycle_rows
    FROM (SELECT *, unnest(range(1, 4)) AS step FROM expected WHERE utc_ts >= (SELECT min(utc_ts) FROM run_logs))
    LEFT JOIN run_logs USING (region, utc_ts, step)
    GROUP BY region, utc_ts, step
)
SELECT region, utc_ts AS start_ts, step AS resume_step,
    CASE WHEN cycle_rows = 0 THEN 'missed' WHEN flag IS NOT NULL THEN 'failed' ELSE 'unfinished' END AS cycle_status,
    attempts, error_message
FROM steps
WHERE flag IS DISTINCT FROM 0
QUALIFY step = min(step) OVER (PARTITION BY region, utc_ts)
