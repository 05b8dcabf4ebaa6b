-- The slots of the relation `raw` with their gaps filled.
SELECT region, utc_ts,
    coalesce(load_mw, load_before, load_mean) AS load_mw,
    CASE WHEN c.load_mw IS NOT NULL THEN 'observed' WHEN load_before IS NOT NULL THEN 'previous_day'
        WHEN load_mean IS NOT NULL THEN 'mean' ELSE 'missing' END AS load_source,
    coalesce(temperature, temperature_before, temperature_mean) AS temperature,
    CASE WHEN c.temperature IS NOT NULL THEN 'observed' WHEN temperature_before IS NOT NULL THEN 'previous_day'
        WHEN temperature_mean IS NOT NULL THEN 'mean' ELSE 'missing' END AS temperature_source
FROM (
    SELECT *,
        lag(load_mw, 96) OVER in_order AS load_before, avg(load_mw) OVER whole AS load_mean,
        lag(temperature, 96) OVER in_order AS temperature_before, avg(temperature) OVER whole AS temperature_mean
    FROM raw
    WINDOW in_order AS (PARTITION BY region ORDER BY utc_ts), whole AS (PARTITION BY region)
) c
