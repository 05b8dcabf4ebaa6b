-- The live tables as they stand after each date on which writes arrive.
WITH versions AS (
    SELECT 'demand' AS table_name, utc_ts, region, load_mw AS reading, received_at, write_id FROM demand_feed
    UNION ALL SELECT 'demand', utc_ts, region, load_mw, NULL, NULL FROM demand_real
    UNION ALL SELECT 'temperature', utc_ts, region, temperature, NULL, NULL FROM temperature_real
    UNION ALL SELECT 'temperature', utc_ts, region, temperature, received_at, write_id FROM temperature_feed
        WHERE flag IS NOT NULL
), dates AS (
    SELECT received_at::DATE AS arrival_date FROM demand_feed UNION SELECT received_at::DATE FROM temperature_feed
), live AS (
    SELECT * FROM dates JOIN versions ON received_at IS NULL OR received_at::DATE <= arrival_date
    WHERE utc_ts IS NOT NULL AND region IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY arrival_date, table_name, utc_ts, region ORDER BY received_at DESC NULLS LAST, write_id DESC) = 1
)
SELECT arrival_date, table_name, count(*) AS live_rows, min(utc_ts) AS first_ts, max(utc_ts) AS last_ts,
    avg(reading) FILTER (NOT isnan(reading)) AS mean_value
FROM live GROUP BY arrival_date, table_name
