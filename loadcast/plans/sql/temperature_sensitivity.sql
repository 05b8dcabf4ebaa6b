WITH observations AS (
    SELECT region, CASE WHEN temperature < 18 THEN 'heating' ELSE 'cooling' END AS regime, temperature, load_mw
    FROM (
        SELECT region, date_trunc('hour', utc_ts) AS hour_ts, avg(load_mw) AS load_mw
        FROM demand_real
        WHERE load_mw IS NOT NULL
        GROUP BY ALL
    ) JOIN ({{hourly_temperatures}}) USING (region, hour_ts)
), lines AS (
    SELECT region, regime, regr_slope(load_mw, temperature) AS slope, regr_intercept(load_mw, temperature) AS intercept
    FROM observations
    GROUP BY region, regime
    HAVING count(DISTINCT temperature) > 1
)
SELECT region, regime, count(*) AS hour_count, slope, intercept,
    sqrt(avg((load_mw - intercept - slope * temperature) ** 2)) AS residual_rmse
FROM observations LEFT JOIN lines USING (region, regime)
GROUP BY region, regime, slope, intercept
