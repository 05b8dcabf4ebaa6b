WITH written AS ({{last_temperature_writes}})
SELECT * FROM written
UNION ALL
SELECT utc_ts, region, temperature, flag FROM temperature_real ANTI JOIN written USING (utc_ts, region)
