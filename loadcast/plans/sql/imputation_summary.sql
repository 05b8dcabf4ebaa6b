WITH raw AS ({{aligned_raw_slots}})
SELECT region, mean_load_mw, mean_temperature,
    count(*) FILTER (load_source = 'observed') AS load_observed_slots,
    count(*) FILTER (load_source = 'previous_day') AS load_previous_day_slots,
    count(*) FILTER (load_source = 'mean') AS load_mean_slots,
    count(*) FILTER (temperature_source = 'observed') AS temperature_observed_slots,
    count(*) FILTER (temperature_source = 'previous_day') AS temperature_previous_day_slots,
    count(*) FILTER (temperature_source = 'mean') AS temperature_mean_slots
FROM ({{filled_slots}})
JOIN (SELECT region, avg(load_mw) AS mean_load_mw, avg(temperature) AS mean_temperature FROM raw GROUP BY region)
    USING (region)
WHERE utc_ts <= (SELECT tick FROM ({{current_window}}))
GROUP BY ALL
