WITH bounds AS ({{current_window}}),
regions AS (SELECT DISTINCT region FROM demand_real),
demand AS (SELECT * FROM demand_real),
raw AS ({{raw_slots}})
SELECT *, utc_ts > (SELECT tick FROM bounds) AS is_horizon FROM ({{filled_slots}})
