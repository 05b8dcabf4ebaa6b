-- The loads measured exactly on a quarter hour.
SELECT * FROM demand_real WHERE load_mw IS NOT NULL AND utc_ts = time_bucket(INTERVAL 15 MINUTE, utc_ts)
