WITH stacked AS (
    SELECT container_number, terminal_key, current_block AS block_code
    FROM {{container_state_replay}}
    WHERE status NOT IN ('departed', 'loaded')
)
SELECT
    yard_block_id, terminal_key, block_code, row_count::BIGINT * bay_count * tier_count AS capacity,
    count(container_number) AS occupied,
    round((100 * occupied / nullif(capacity, 0))::DECIMAL(38, 9), 1)::DOUBLE AS occupancy_pct
FROM ops_yard_block LEFT JOIN stacked USING (terminal_key, block_code)
WHERE is_active
GROUP BY 1, 2, 3, 4
