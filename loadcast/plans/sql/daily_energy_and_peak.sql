WITH held AS (
    SELECT *, epoch_us(least(
        lead(utc_ts) OVER (PARTITION BY region ORDER BY utc_ts), utc_ts + INTERVAL 15 MINUTE,
            utc_ts::DATE + INTERVAL 1 DAY
    ) - utc_ts) / 3600e6 AS hours
    FROM demand_real
    WHERE load_mw IS NOT NULL
)
SELECT region, utc_ts::DATE AS utc_date, sum(hours) AS covered_hours, sum(load_mw * hours) AS energy_mwh,
    energy_mwh / covered_hours AS mean_mw, max(load_mw) AS peak_mw,
    first(utc_ts ORDER BY load_mw DESC, utc_ts) AS peak_ts
FROM held
GROUP BY region, utc_date
