WITH readings AS (
    SELECT series, region, reading, utc_ts > tick - INTERVAL 7 DAY AS is_recent
    FROM ({{live_readings}}) JOIN ({{current_window}}) ON utc_ts BETWEEN first_slot AND tick
    WHERE reading IS NOT NULL
), deciles AS (
    SELECT series, region, [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT series, region, list_sort(list(reading)) AS ascending FROM readings WHERE NOT is_recent GROUP BY ALL)
), binned AS (
    SELECT series, region, is_recent, len([edge FOR edge IN edges IF edge < reading]) AS own_bin,
        unnest(range(10)) AS bin
    FROM readings JOIN deciles USING (series, region)
), shares AS (
    SELECT series, region, count(*) FILTER (NOT is_recent) AS baseline_count,
        count(*) FILTER (is_recent) AS recent_count,
        (count(*) FILTER (NOT is_recent AND own_bin = bin) + 0.5) / (baseline_count + 5) AS baseline_share,
        (count(*) FILTER (is_recent AND own_bin = bin) + 0.5) / (recent_count + 5) AS recent_share
    FROM binned
    GROUP BY series, region, bin
)
SELECT series, region, baseline_count, recent_count,
    sum((recent_share - baseline_share) * ln(recent_share / baseline_share)) AS psi
FROM shares
WHERE recent_count > 0
GROUP BY ALL
