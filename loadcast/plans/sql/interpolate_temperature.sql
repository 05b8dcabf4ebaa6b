WITH spans AS (
    SELECT *, lead(utc_ts) OVER w AS next_ts, lead(temperature) OVER w AS next_temperature
    FROM temperature_real
    WHERE temperature IS NOT NULL
    WINDOW w AS (PARTITION BY region ORDER BY utc_ts)
), slots AS (
    SELECT *, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, utc_ts), next_ts, INTERVAL 15 MINUTE)) AS slot_ts
    FROM spans
    WHERE next_ts <= utc_ts + INTERVAL 6 HOUR
)
SELECT region, utc_ts, temperature, false AS is_interpolated
FROM spans
WHERE utc_ts = time_bucket(INTERVAL 15 MINUTE, utc_ts)
UNION ALL
SELECT region, slot_ts,
    temperature + (next_temperature - temperature) * epoch_us(slot_ts - utc_ts) / epoch_us(next_ts - utc_ts), true
FROM slots
WHERE slot_ts > utc_ts AND slot_ts < next_ts
