WITH revised AS (
    SELECT *, coalesce(abs(load_pred - lag(load_pred)
        OVER (PARTITION BY region, utc_ts ORDER BY run_ts, start_ts)), 0) AS step
    FROM forecast_runs
    WHERE load_pred IS NOT NULL
)
SELECT region, utc_ts, count(*) AS run_count, first(load_pred ORDER BY run_ts, start_ts) AS first_mw,
    last(load_pred ORDER BY run_ts, start_ts) AS last_mw, max(load_pred) - min(load_pred) AS range_mw,
    sum(step) AS total_revision_mw, max(step) AS max_revision_mw
FROM revised
GROUP BY region, utc_ts
