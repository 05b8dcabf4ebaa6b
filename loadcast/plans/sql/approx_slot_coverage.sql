SELECT ['day', 'month', NULL, 'total'][grouping(month_start, utc_date) + 1] AS period_level,
    coalesce(utc_date, month_start) AS period_start, count(*) AS reading_count,
    count(DISTINCT region) AS regions_estimate,
    count(DISTINCT (region, time_bucket(INTERVAL 15 MINUTE, utc_ts))) AS slots_estimate
FROM (SELECT *, date_trunc('month', utc_ts)::DATE AS month_start, utc_ts::DATE AS utc_date FROM demand_real)
WHERE load_mw IS NOT NULL
GROUP BY ROLLUP (month_start, utc_date)
HAVING count(*) > 0
