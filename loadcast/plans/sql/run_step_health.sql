SELECT step, region, utc_ts::DATE AS utc_date, step_name, count(*) AS attempts, count(DISTINCT utc_ts) AS cycles,
    count(*) FILTER (success_flag = 0) AS successes, count(*) FILTER (success_flag <> 0) AS failures,
    count(*) FILTER (success_flag IS NULL) AS unknowns, avg(elapsed) AS mean_elapsed_s, max(elapsed) AS max_elapsed_s,
    count(*) FILTER (elapsed > 900) AS overruns
FROM (SELECT *, (epoch_us(run_ts) - epoch_us(utc_ts - INTERVAL 15 MINUTE)) / 1e6 AS elapsed FROM run_logs)
LEFT JOIN step_lookup USING (step)
GROUP BY ALL
