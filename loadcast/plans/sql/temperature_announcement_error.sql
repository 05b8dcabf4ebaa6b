WITH readings AS (
    SELECT region,
        first(temperature ORDER BY received_at, write_id) - last(temperature ORDER BY received_at, write_id) AS miss
    FROM temperature_feed
    WHERE region IS NOT NULL AND utc_ts IS NOT NULL AND flag IS NOT NULL AND NOT isnan(temperature)
    GROUP BY region, utc_ts
)
SELECT region, count(*) AS readings, count(*) FILTER (miss <> 0) AS revised_readings, avg(miss) AS bias_degrees,
    avg(abs(miss)) AS mae_degrees, max(abs(miss)) AS max_error_degrees
FROM readings
GROUP BY region
