SELECT w.utc_ts, w.region, d.load_mw AS old_load_mw, w.load_mw AS new_load_mw, w.write_id,
    CASE WHEN d.region IS NULL THEN 'inserted' WHEN d.load_mw IS NOT DISTINCT FROM w.load_mw THEN 'unchanged'
        ELSE 'updated' END AS change_type
FROM ({{last_demand_writes}}) w LEFT JOIN demand_real d ON d.utc_ts = w.utc_ts AND d.region = w.region
