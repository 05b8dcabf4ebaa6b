WITH predictions AS (
    SELECT *, (floor((epoch_us(utc_ts) - epoch_us(start_ts)) / 3600e6) + 1)::INTEGER AS lead_hour,
        rank() OVER (PARTITION BY region ORDER BY run_ts DESC, start_ts DESC) = 1 AS is_newest
    FROM forecast_runs
), errors AS (
    SELECT region, lead_hour, count(*) AS n, list_sort(list(load_mw - load_pred)) AS ascending
    FROM predictions JOIN demand_real USING (region, utc_ts)
    WHERE load_mw IS NOT NULL AND load_pred IS NOT NULL
    GROUP BY region, lead_hour
)
SELECT region, utc_ts, lead_hour, load_pred, coalesce(n, 0) AS error_count,
    CASE WHEN n >= 5 THEN load_pred + ascending[(n + 9) // 10] END AS lower_mw,
    CASE WHEN n >= 5 THEN load_pred + ascending[(9 * n + 9) // 10] END AS upper_mw
FROM predictions LEFT JOIN errors USING (region, lead_hour)
WHERE is_newest
