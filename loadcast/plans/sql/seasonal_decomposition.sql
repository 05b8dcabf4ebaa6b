WITH trended AS (
    SELECT region, utc_ts, load_mw, CASE WHEN count(*) OVER w >= 72 THEN avg(load_mw) OVER w END AS trend_mw
    FROM ({{slot_loads}})
    WINDOW w AS (
        PARTITION BY region ORDER BY utc_ts
            RANGE BETWEEN INTERVAL 720 MINUTE PRECEDING AND INTERVAL 705 MINUTE FOLLOWING
    )
)
SELECT *, avg(load_mw - trend_mw) OVER (PARTITION BY region, utc_ts::TIME) AS seasonal_mw,
    load_mw - trend_mw - seasonal_mw AS residual_mw
FROM trended
