WITH days AS (
    SELECT day, strftime(CASE WHEN strftime(day, '%m-%d') = '02-29' THEN day
        ELSE day + INTERVAL 1 DAY END, '%m-%d') AS source
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS days(day)
)
SELECT series, region, day + (h.utc_ts - date_trunc('day', h.utc_ts)) AS utc_ts, h.utc_ts AS source_ts, reading, flag
FROM ({{archived_readings}}) h JOIN days ON strftime(h.utc_ts, '%m-%d') = source
WHERE h.utc_ts = time_bucket(CASE series WHEN 'demand' THEN INTERVAL 15 MINUTE ELSE INTERVAL 1 HOUR END, h.utc_ts)
QUALIFY h.utc_ts = max(h.utc_ts) OVER (PARTITION BY series, region, day, h.utc_ts::TIME)
