WITH cycles AS (SELECT DISTINCT start_ts, utc_ts FROM forecast_runs),
offers AS (
    SELECT c.*, region, load_pred AS mw, if(r.start_ts = c.start_ts, 1, 2) AS kind, r.start_ts AS since, run_ts
    FROM cycles c JOIN forecast_runs r ON r.utc_ts = c.utc_ts AND r.start_ts <= c.start_ts
    UNION ALL
    SELECT c.*, region, load_mw, 3, d.utc_ts, NULL
    FROM cycles c, range(1, 8) back(days), demand_real d
    WHERE d.utc_ts = c.utc_ts - to_days(days) AND d.utc_ts < c.start_ts
), chosen AS (
    SELECT * FROM offers WHERE mw IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY start_ts, utc_ts, region ORDER BY kind, since DESC, run_ts DESC) = 1
)
SELECT start_ts, utc_ts, sum(mw) AS system_mw, coalesce(sum(mw) FILTER (kind > 1), 0) AS fallback_mw,
    count(*) FILTER (kind = 1) AS fresh_regions,
    count(*) FILTER (kind = 2) AS carried_regions,
    count(*) FILTER (kind = 3) AS naive_regions,
    (SELECT count(*) FROM (SELECT region FROM forecast_runs UNION SELECT region FROM demand_real)) - count(mw)
        AS missing_regions
FROM cycles LEFT JOIN chosen USING (start_ts, utc_ts)
GROUP BY start_ts, utc_ts
