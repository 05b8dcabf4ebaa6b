SELECT region, date_trunc('hour', utc_ts) AS hour_ts, count(*) AS reading_count, count(load_mw) AS value_count,
    avg(load_mw) AS mean_mw, min(load_mw) AS min_mw, max(load_mw) AS max_mw
FROM ({{last_demand_writes}})
GROUP BY ALL
