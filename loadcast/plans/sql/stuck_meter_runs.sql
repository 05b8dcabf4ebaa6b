WITH marked AS (
    SELECT *, coalesce(load_mw <> lag(load_mw) OVER w OR utc_ts > lag(utc_ts) OVER w + INTERVAL 1 HOUR, true) AS opens
    FROM demand_real
    WHERE load_mw IS NOT NULL
    WINDOW w AS (PARTITION BY region ORDER BY utc_ts)
)
SELECT region, min(utc_ts) AS first_ts, max(utc_ts) AS last_ts, count(*) AS reading_count, min(load_mw) AS load_mw
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY region ORDER BY utc_ts) AS run_no FROM marked)
GROUP BY region, run_no
HAVING max(utc_ts) >= min(utc_ts) + INTERVAL 1 HOUR
