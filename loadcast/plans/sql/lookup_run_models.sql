SELECT c.region, c.utc_ts AS start_ts, m.region IS NOT NULL AS has_model,
    octet_length(model_blob) AS model_bytes, sha256(model_blob) AS model_sha256
FROM (SELECT DISTINCT region, utc_ts FROM run_logs) c
LEFT JOIN model_store m ON m.region = c.region AND m.start_time = strftime(c.utc_ts, '%Y-%m-%d %H:%M:%S')
