WITH writes AS (
    SELECT DISTINCT region, utc_ts, write_id, received_at, CASE WHEN NOT isnan(load_mw) THEN load_mw END AS load_mw
    FROM demand_feed
    WHERE utc_ts IS NOT NULL AND region IS NOT NULL
), openers AS (
    SELECT * FROM writes
    WINDOW w AS (PARTITION BY region, utc_ts ORDER BY received_at, write_id)
    QUALIFY row_number() OVER w = 1 OR load_mw IS DISTINCT FROM lag(load_mw) OVER w
)
SELECT region, utc_ts, (row_number() OVER v)::INTEGER AS version_no, write_id, load_mw, received_at AS valid_from,
    lead(received_at) OVER v AS valid_to, lead(received_at) OVER v IS NULL AS is_current
FROM openers
WINDOW v AS (PARTITION BY region, utc_ts ORDER BY received_at, write_id)
