WITH writes AS (
    SELECT series, region, write_id, utc_ts, (epoch_us(received_at) - epoch_us(utc_ts)) / 1e6 AS delay,
        count(*) AS copies
    FROM ({{delivered_writes}})
    WHERE region IS NOT NULL AND utc_ts IS NOT NULL
    GROUP BY ALL
)
SELECT series, region, count(*) AS write_count, (sum(copies) - count(*))::BIGINT AS redeliveries,
    count(*) - count(DISTINCT utc_ts) AS rewrites, count(*) FILTER (delay > 900) AS late_writes,
    list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay_s,
    list_sort(list(delay))[(95 * count(*) + 99) // 100] AS p95_delay_s, max(delay) AS max_delay_s
FROM writes
GROUP BY series, region
