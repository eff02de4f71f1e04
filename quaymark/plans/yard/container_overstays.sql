WITH log AS (
    SELECT *, bool_or(event_type IN ('gate-out', 'load')) OVER newest_first AS has_left_since
    FROM ops_container_event
    WHERE event_timestamp <= TIMESTAMPTZ '2024-12-01 00:00:00+00'
    WINDOW newest_first AS (PARTITION BY container_number ORDER BY event_timestamp DESC, event_id DESC)
), stays AS (
    SELECT container_number, min(event_timestamp) AS started_at FROM log WHERE NOT has_left_since GROUP BY 1
)
SELECT
    container_number, terminal_key, carrier_key, is_reefer, is_hazardous, started_at,
    ceil((epoch_us(TIMESTAMPTZ '2024-12-01 00:00:00+00') - epoch_us(started_at)) / 86400e6)::BIGINT - 7 AS days_over,
    status,
    CASE WHEN status IN ('departed', 'loaded') THEN 'left_by_master' WHEN days_over > 358 THEN 'implausible_start' END
        AS doubt
FROM stays JOIN ops_container USING (container_number)
WHERE days_over > 0
