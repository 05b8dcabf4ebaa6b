SELECT region, month(utc_ts)::INTEGER AS monofyear, (isodow(utc_ts) >= 6)::INTEGER AS weekend,
    (hour(utc_ts) * 4 + minute(utc_ts) // 15)::INTEGER AS slot_of_day, count(*) AS reading_count,
    avg(load_mw) AS mean_mw, stddev_samp(load_mw) AS stddev_mw, avg(load_mw) / nullif(max(magnitude), 0) AS shape_index
FROM (SELECT *, avg(abs(load_mw)) OVER (PARTITION BY region) AS magnitude FROM demand_real WHERE load_mw IS NOT NULL)
GROUP BY ALL
