SELECT region, time_bucket(INTERVAL 15 MINUTE, utc_ts) AS slot_ts, count(*) AS row_count, count(load_mw) AS value_count,
    avg(load_mw) AS mean_mw, min(load_mw) AS min_mw, max(load_mw) AS max_mw,
    arg_max(load_mw, utc_ts) FILTER (load_mw IS NOT NULL) AS last_mw,
    bool_or(utc_ts = time_bucket(INTERVAL 15 MINUTE, utc_ts)) AS has_grid_row
FROM demand_real
GROUP BY ALL
