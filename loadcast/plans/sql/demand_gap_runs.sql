WITH bounds AS ({{current_window}}), spine AS (
    SELECT region, unnest(generate_series(min(utc_ts), (SELECT tick FROM bounds), INTERVAL 15 MINUTE)) AS utc_ts
    FROM ({{slot_loads}})
    GROUP BY region
), numbered AS (
    SELECT s.region, s.utc_ts, d.load_mw, d.region IS NOT NULL AS has_row,
        count(d.load_mw) OVER (PARTITION BY s.region ORDER BY s.utc_ts) AS loads_so_far
    FROM spine s LEFT JOIN demand_real d ON d.region = s.region AND d.utc_ts = s.utc_ts
)
SELECT region, min(utc_ts) AS gap_start, max(utc_ts) AS gap_end, count(*) AS missing_slots,
    count(*) FILTER (has_row) AS null_rows, max(utc_ts) = (SELECT tick FROM bounds) AS is_open
FROM numbered
WHERE load_mw IS NULL
GROUP BY region, loads_so_far
