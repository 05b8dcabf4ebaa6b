SELECT region, utc_ts, load_mw, count(load_mw) OVER w AS reading_count, avg(load_mw) OVER w AS mean_mw,
    min(load_mw) OVER w AS min_mw, max(load_mw) OVER w AS max_mw, stddev_samp(load_mw) OVER w AS stddev_mw
FROM demand_real
WINDOW w AS (PARTITION BY region ORDER BY epoch_us(utc_ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
QUALIFY utc_ts = time_bucket(INTERVAL 15 MINUTE, utc_ts)
