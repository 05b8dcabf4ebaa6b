-- Every history line with its typed fields and, unless it can be loaded, the reason why not.
WITH split AS (
    SELECT *, string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, -1) ELSE line END, chr(9)) AS f
    FROM history_lines
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?')
            AND f[1] NOT LIKE '0000%' THEN try_cast(f[1] AS TIMESTAMP) END AS utc_ts,
        f[2] AS region,
        CASE WHEN regexp_full_match(f[3], '-?\d+(\.\d+)?([eE][-+]?\d+)?') THEN try_cast(f[3] AS DOUBLE) END AS reading,
        CASE WHEN regexp_full_match(f[4], '-?\d{1,9}') THEN try_cast(f[4] AS INTEGER) END AS flag
    FROM split
), checked AS (
    SELECT *, CASE
        WHEN series NOT IN ('demand', 'temperature') THEN 'series'
        WHEN len(f) <> CASE series WHEN 'demand' THEN 3 ELSE 4 END THEN 'fields'
        WHEN utc_ts IS NULL THEN 'time'
        WHEN length(region) NOT BETWEEN 1 AND 64 THEN 'region'
        WHEN f[3] <> '' AND NOT coalesce(isfinite(reading), false) THEN 'value'
        WHEN series = 'temperature' AND flag IS NULL THEN 'flag' END AS fault
    FROM typed
)
SELECT line_id, series, file_name, line, utc_ts, region, reading, flag,
    coalesce(fault, CASE WHEN line_id > min(line_id) OVER (PARTITION BY fault, series, utc_ts, region)
        THEN 'duplicate' END) AS reason
FROM checked
