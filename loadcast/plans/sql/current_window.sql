-- The tick of the current cycle, with the start of its training year and the end of its horizon.
SELECT tick - INTERVAL 1 YEAR AS first_slot, tick, tick + INTERVAL 6 HOUR AS last_slot
FROM (SELECT time_bucket(INTERVAL 15 MINUTE, max(utc_ts)) AS tick FROM demand_real)
