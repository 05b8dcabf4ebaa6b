SELECT region, utc_ts, load_pred AS load_mw, start_ts, run_ts
FROM forecast_runs
QUALIFY row_number() OVER (PARTITION BY region, utc_ts ORDER BY run_ts DESC, start_ts DESC) = 1
