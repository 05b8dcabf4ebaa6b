-- Both feeds as one, redeliveries included.
SELECT 'demand' AS series, write_id, received_at, region, utc_ts, NULL::INTEGER AS flag FROM demand_feed
UNION ALL
SELECT 'temperature', write_id, received_at, region, utc_ts, flag FROM temperature_feed
