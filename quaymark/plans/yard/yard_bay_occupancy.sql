WITH bays AS (
    SELECT *, unnest(generate_series(1, bay_count))::INT AS current_bay, row_count::BIGINT * tier_count AS capacity
    FROM ops_yard_block
    WHERE is_active
)
SELECT
    yard_block_id, terminal_key, block_code, bays.current_bay AS bay_number, capacity,
    count(container_number) AS occupied,
    round((100 * occupied / nullif(capacity, 0))::DECIMAL(38, 9), 1)::DOUBLE AS occupancy_pct
FROM bays LEFT JOIN {{stacked_containers}} USING (terminal_key, block_code, current_bay)
GROUP BY 1, 2, 3, 4, 5
