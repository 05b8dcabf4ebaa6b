WITH numbered AS (
    SELECT *, count(*) FILTER (success_flag = 0) OVER w AS successes_so_far, lead(run_ts) OVER w AS next_run_ts
    FROM run_logs
    WHERE success_flag IS NOT NULL
    WINDOW w AS (PARTITION BY region, step ORDER BY run_ts, utc_ts)
)
SELECT region, step, (row_number() OVER (PARTITION BY region, step ORDER BY successes_so_far))::INTEGER AS streak_no,
    min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts, count(*) AS failures,
    first(error_message ORDER BY run_ts, utc_ts) AS first_message,
    last(next_run_ts ORDER BY run_ts, utc_ts) AS recovered_ts
FROM numbered
WHERE success_flag <> 0
GROUP BY region, step, successes_so_far
HAVING count(*) >= 2
