WITH bounds AS ({{current_window}}),
late AS (SELECT w.* FROM ({{last_demand_writes}}) w JOIN bounds ON utc_ts BETWEEN first_slot AND tick),
regions AS (SELECT DISTINCT region FROM demand_history),
demand AS (
    SELECT utc_ts, region, load_mw FROM late
    UNION ALL
    SELECT utc_ts, region, load_mw FROM demand_real ANTI JOIN late USING (utc_ts, region)
),
raw AS ({{raw_slots}})
SELECT region, utc_ts, load_mw, temperature, lag24, lag96, region IN (SELECT region FROM late) AS was_rebuilt
FROM ({{feature_rows}})
