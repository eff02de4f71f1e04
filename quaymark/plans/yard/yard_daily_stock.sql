WITH spells AS (
    SELECT
        container_number, event_type, epoch_us(event_timestamp) AS since,
        lead(epoch_us(event_timestamp)) OVER (PARTITION BY container_number ORDER BY event_timestamp, event_id) AS till
    FROM (SELECT DISTINCT * FROM ops_container_event)
), in_stock AS (
    SELECT * FROM spells JOIN ops_container USING (container_number) WHERE event_type NOT IN ('gate-out', 'load')
), days AS (
    SELECT terminal_key, unnest(generate_series(DATE '2024-06-01', DATE '2024-11-30',
        INTERVAL 1 DAY))::DATE AS stock_date
    FROM dim_terminal
)
SELECT
    days.terminal_key, stock_date, count(container_number) AS container_count,
    count(*) FILTER (is_reefer) AS reefer_count, count(*) FILTER (is_hazardous) AS hazardous_count
FROM days
LEFT JOIN in_stock ON in_stock.terminal_key = days.terminal_key
    AND since < epoch_us(stock_date + 1) AND coalesce(till, 9e18::BIGINT) >= epoch_us(stock_date + 1)
GROUP BY ALL
