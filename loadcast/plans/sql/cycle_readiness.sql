WITH bounds AS ({{current_window}}),
loads AS (SELECT l.* FROM ({{slot_loads}}) l JOIN bounds ON utc_ts BETWEEN first_slot AND tick),
hours AS (
    SELECT region, date_trunc('hour', utc_ts) AS hour_ts, count(*) AS row_count,
        first(temperature ORDER BY utc_ts) AS temperature
    FROM temperature_real JOIN bounds ON utc_ts BETWEEN first_slot AND last_slot
    GROUP BY ALL
),
horizon AS (SELECT unnest(generate_series(tick + INTERVAL 15 MINUTE, last_slot, INTERVAL 15 MINUTE)) AS slot
    FROM bounds)
SELECT region, first_slot AS train_from, tick + INTERVAL 15 MINUTE AS start_ts, last_slot AS score_until,
    (SELECT max(utc_ts) FROM loads WHERE region = r.region) AS last_load_ts,
    (SELECT count(*) FROM loads WHERE region = r.region) AS load_slots,
    (SELECT count(temperature) FROM hours WHERE region = r.region) AS temperature_hours,
    (SELECT count(*) FROM hours WHERE region = r.region AND row_count > 1) AS crowded_hours,
    (SELECT count(temperature) FROM hours JOIN horizon ON hour_ts = date_trunc('hour', slot) WHERE region = r.region)
        AS announced_slots
FROM (SELECT DISTINCT region FROM demand_history) r JOIN bounds ON tick IS NOT NULL
