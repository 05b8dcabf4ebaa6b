WITH loads AS (SELECT *, date_trunc('month', utc_ts)::DATE AS month_start FROM ({{slot_loads}})), peaks AS (
    SELECT month_start, utc_ts AS peak_ts, round(sum(load_mw), 3) AS system_mw
    FROM loads
    GROUP BY month_start, utc_ts
    QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY system_mw DESC, utc_ts) = 1
)
SELECT month_start, region, peak_ts, system_mw, max(load_mw) FILTER (utc_ts = peak_ts) AS coincident_mw,
    coincident_mw / nullif(system_mw, 0) AS system_share, max(load_mw) AS own_peak_mw
FROM loads JOIN peaks USING (month_start)
GROUP BY month_start, region, peak_ts, system_mw
