WITH ranked AS (
    SELECT region, count(*) AS reading_count, list(load_mw ORDER BY load_mw DESC) AS loads, unnest(range(101)) AS share
    FROM demand_real
    WHERE load_mw IS NOT NULL
    GROUP BY region
)
SELECT region, share::INTEGER AS exceeded_percent, reading_count,
    loads[greatest(1, (share * reading_count + 99) // 100)] AS load_mw
FROM ranked
