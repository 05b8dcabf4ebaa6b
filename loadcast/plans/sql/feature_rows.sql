-- The feature rows of the relation `raw`.
SELECT *,
    cos(2 * pi() * lineartrend) * weekend AS wkfreqcos1, sin(2 * pi() * lineartrend) * weekend AS wkfreqsin1,
    cos(2 * pi() * lineartrend) * (1 - weekend) AS wdfreqcos1,
        sin(2 * pi() * lineartrend) * (1 - weekend) AS wdfreqsin1,
    cos(4 * pi() * lineartrend) * weekend AS wkfreqcos2, sin(4 * pi() * lineartrend) * weekend AS wkfreqsin2,
    cos(4 * pi() * lineartrend) * (1 - weekend) AS wdfreqcos2, sin(4 * pi() * lineartrend) * (1 - weekend) AS wdfreqsin2
FROM (
    SELECT utc_ts, region, load_mw, temperature,
        lag(load_mw, 24) OVER w AS lag24, lag(load_mw, 25) OVER w AS lag25, lag(load_mw, 26) OVER w AS lag26,
        lag(load_mw, 27) OVER w AS lag27, lag(load_mw, 28) OVER w AS lag28, lag(load_mw, 31) OVER w AS lag31,
        lag(load_mw, 36) OVER w AS lag36, lag(load_mw, 40) OVER w AS lag40, lag(load_mw, 48) OVER w AS lag48,
        lag(load_mw, 72) OVER w AS lag72, lag(load_mw, 96) OVER w AS lag96,
        hour(utc_ts)::TINYINT AS hourofday,
        (dayofweek(utc_ts) + 1)::TINYINT AS dayinweek,
        month(utc_ts)::TINYINT AS monofyear,
        (isodow(utc_ts) >= 6)::TINYINT AS weekend,
        (hour(utc_ts) BETWEEN 8 AND 18)::TINYINT AS businesstime,
        (hour(utc_ts) BETWEEN 5 AND 8)::TINYINT AS ismorning,
        ((row_number() OVER w - 1) // 24) / 365.25::DOUBLE AS lineartrend
    FROM ({{filled_slots}})
    WINDOW w AS (PARTITION BY region ORDER BY utc_ts)
)
