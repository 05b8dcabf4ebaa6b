WITH bounds AS ({{current_window}}),
regions AS (SELECT DISTINCT region FROM demand_history),
demand AS (SELECT * FROM demand_real)
SELECT * FROM ({{raw_slots}})
