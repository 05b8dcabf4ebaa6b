WITH written AS ({{last_demand_writes}})
SELECT utc_ts, region, load_mw FROM written
UNION ALL
SELECT utc_ts, region, load_mw FROM demand_real ANTI JOIN written USING (utc_ts, region)
