SELECT DISTINCT
    maintenance_id, terminal_key, block_code,
    CASE
        WHEN coalesce(length(block_code), 0) NOT BETWEEN 1 AND 10 THEN 'bad_block'
        WHEN start_time IS NULL OR end_time IS NULL OR end_time <= start_time THEN 'bad_window'
        WHEN coalesce(length(reason), 0) NOT BETWEEN 1 AND 255 THEN 'bad_reason'
        WHEN coalesce(length(operator), 0) NOT BETWEEN 1 AND 100 THEN 'bad_operator'
        WHEN terminal_code IS NULL THEN 'unknown_terminal'
        ELSE 'accepted'
    END AS outcome
FROM ops_maintenance_block LEFT JOIN dim_terminal USING (terminal_key)
