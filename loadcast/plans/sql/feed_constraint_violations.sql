WITH writes AS ({{delivered_writes}}), offences AS (
    SELECT *, 'null_region' AS rule FROM writes WHERE region IS NULL
    UNION ALL SELECT *, 'null_time' FROM writes WHERE utc_ts IS NULL
    UNION ALL SELECT *, 'null_flag' FROM writes WHERE series = 'temperature' AND flag IS NULL
    UNION ALL SELECT *, 'repeated_key' FROM writes WHERE region IS NOT NULL AND utc_ts IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY series, region, utc_ts) > 1
)
SELECT series, region, utc_ts, rule, count(*) AS row_count, count(DISTINCT write_id) AS write_count,
    min(write_id) AS first_write_id
FROM offences
GROUP BY ALL
