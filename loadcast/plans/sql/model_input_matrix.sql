WITH rows AS (
    SELECT region, utc_ts, load_mw, utc_ts <= (SELECT tick FROM ({{current_window}})) AS is_training,
        [temperature, lag24, lag25, lag26, lag27, lag28, lag31, lag36, lag40, lag48, lag72, lag96,
            hourofday, dayinweek, monofyear, weekend, businesstime, ismorning, lineartrend,
            wkfreqcos1, wkfreqsin1, wdfreqcos1, wdfreqsin1, wkfreqcos2, wkfreqsin2, wdfreqcos2,
                wdfreqsin2] AS predictors
    FROM ({{build_feature_table}})
)
SELECT region, utc_ts, CASE WHEN is_training THEN 'train' ELSE 'score' END AS row_role,
    CASE WHEN is_training THEN load_mw END AS label_mw, predictors
FROM rows
WHERE list_count(predictors) = 27
