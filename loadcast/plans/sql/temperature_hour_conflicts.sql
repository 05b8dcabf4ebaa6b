WITH crowded AS (
    SELECT region, date_trunc('hour', utc_ts) AS hour_ts, count(*) AS row_count, min(utc_ts) AS first_ts,
        max(utc_ts) AS last_ts, min(temperature) AS min_temperature, max(temperature) AS max_temperature
    FROM temperature_real
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT *, (
    SELECT count(*) FROM demand_real d
    WHERE d.region = c.region AND date_trunc('hour', d.utc_ts) = c.hour_ts
        AND d.utc_ts = time_bucket(INTERVAL 15 MINUTE, d.utc_ts)
) AS slots_affected
FROM crowded c
