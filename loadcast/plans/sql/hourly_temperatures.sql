-- The earliest known temperature of each region and hour.
SELECT region, date_trunc('hour', utc_ts) AS hour_ts, arg_min(temperature, utc_ts) AS temperature
FROM temperature_real
WHERE temperature IS NOT NULL
GROUP BY ALL
