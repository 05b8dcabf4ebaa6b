WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(start_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND start_time NOT LIKE '0000%' THEN try_cast(start_time AS TIMESTAMP) END AS start_ts
    FROM model_store
)
SELECT region, start_time, CASE
        WHEN start_ts IS NULL THEN 'unreadable'
        WHEN row_number() OVER (PARTITION BY region ORDER BY start_ts DESC NULLS LAST) <= 2 THEN 'recent'
        WHEN start_ts = max(start_ts) OVER (PARTITION BY region, start_ts::DATE) THEN 'daily'
        ELSE 'expired' END AS decision,
    decision <> 'expired' AS is_kept, octet_length(model_blob) AS model_bytes
FROM dated
