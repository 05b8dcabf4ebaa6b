WITH pauses AS (
    SELECT *, epoch_us(received_at - lag(received_at)
        OVER (PARTITION BY region ORDER BY received_at, write_id)) / 1e6 AS pause
    FROM (SELECT DISTINCT region, write_id, received_at FROM demand_feed WHERE region IS NOT NULL)
)
SELECT region, min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS write_count,
    max(pause) FILTER (pause >= 1500) AS silence_before_s
FROM (SELECT *, count(*) FILTER (pause >= 1500) OVER (PARTITION BY region ORDER BY received_at) AS session_no
    FROM pauses)
GROUP BY region, session_no
