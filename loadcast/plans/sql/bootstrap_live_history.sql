WITH moved AS (
    SELECT series, region,
        utc_ts + (CASE series WHEN 'demand' THEN TIMESTAMP '2024-03-12 20:30:00'
            ELSE TIMESTAMP '2024-03-13 02:00:00' END
            - date_trunc('minute', max(utc_ts) OVER (PARTITION BY series))) AS utc_ts,
        reading, flag
    FROM ({{archived_readings}})
)
SELECT * FROM moved
UNION ALL
SELECT live.* FROM ({{live_readings}}) live ANTI JOIN moved USING (series, region, utc_ts)
