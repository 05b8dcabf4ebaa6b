WITH centred AS (
    SELECT *, median(load_mw) OVER (PARTITION BY region, hour(utc_ts), isodow(utc_ts) >= 6) AS median_mw
    FROM demand_real
    WHERE load_mw IS NOT NULL
), scaled AS (
    SELECT *, median(abs(load_mw - median_mw)) OVER (PARTITION BY region, hour(utc_ts), isodow(utc_ts) >= 6) AS mad_mw
    FROM centred
)
SELECT region, utc_ts, load_mw, median_mw, mad_mw, 0.6745 * (load_mw - median_mw) / nullif(mad_mw, 0) AS score
FROM scaled
WHERE abs(score) > 3.5
