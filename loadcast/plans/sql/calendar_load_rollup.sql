WITH totals AS (
    SELECT ['region_month', 'region', 'month', 'total'][grouping(region, month_start) + 1] AS rollup_level,
        region, month_start, count(*) AS slot_count, sum(load_mw) / 4 AS energy_mwh,
        coalesce(sum(load_mw) FILTER (hour(utc_ts) BETWEEN 8 AND 18), 0) / 4 AS business_mwh,
        coalesce(sum(load_mw) FILTER (isodow(utc_ts) >= 6), 0) / 4 AS weekend_mwh,
        min(load_mw) AS min_mw, max(load_mw) AS max_mw
    FROM (SELECT *, date_trunc('month', utc_ts)::DATE AS month_start FROM ({{slot_loads}}))
    GROUP BY CUBE (region, month_start)
    HAVING count(*) > 0
)
SELECT rollup_level, t.region, month_start, region_name, slot_count, energy_mwh, business_mwh, weekend_mwh, min_mw,
    max_mw
FROM totals t LEFT JOIN region_lookup l ON l.region::VARCHAR = t.region
