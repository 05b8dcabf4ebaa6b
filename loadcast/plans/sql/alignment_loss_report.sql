WITH classed AS (
    SELECT region, date_trunc('month', utc_ts)::DATE AS month_start, CASE
        WHEN utc_ts <> time_bucket(INTERVAL 15 MINUTE, utc_ts) THEN 'off_grid'
        WHEN load_mw IS NULL THEN 'null_load'
        WHEN NOT EXISTS (
            SELECT 1 FROM temperature_real t
            WHERE t.region = d.region AND date_trunc('hour', t.utc_ts) = date_trunc('hour', d.utc_ts)
        ) THEN 'no_temperature'
        ELSE 'kept' END AS fate
    FROM demand_real d
)
SELECT region, month_start, count(*) AS total_rows, count(*) FILTER (fate = 'off_grid') AS off_grid_rows,
    count(*) FILTER (fate = 'null_load') AS null_load_rows,
    count(*) FILTER (fate = 'no_temperature') AS no_temperature_rows,
    count(*) FILTER (fate = 'kept') AS kept_rows, kept_rows / total_rows AS kept_share
FROM classed
GROUP BY region, month_start
