-- The write that decides each key of the demand feed.
SELECT utc_ts, region, CASE WHEN NOT isnan(load_mw) THEN load_mw END AS load_mw, write_id
FROM demand_feed
WHERE utc_ts IS NOT NULL AND region IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY utc_ts, region ORDER BY received_at DESC, write_id DESC) = 1
