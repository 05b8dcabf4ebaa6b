-- The write that decides each key of the temperature feed.
SELECT utc_ts, region, CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature, flag
FROM temperature_feed
WHERE utc_ts IS NOT NULL AND region IS NOT NULL AND flag IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY utc_ts, region ORDER BY received_at DESC, write_id DESC) = 1
