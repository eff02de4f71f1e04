WITH moves AS (
    SELECT
        request_id, container_number, to_block, received_at, concat_ws(':', to_block, to_row, to_bay, to_tier) AS slot,
        coalesce(
            last_value(if(endpoint = 'container', r.terminal_key, NULL) IGNORE NULLS)
                OVER (PARTITION BY container_number ORDER BY request_id),
            stored.terminal_key
        ) AS terminal
    FROM {{accepted_requests}} r LEFT JOIN ops_container stored USING (container_number)
    QUALIFY endpoint = 'position'
), reserved AS (
    SELECT request_id, r.maintenance_id
    FROM moves m
    JOIN {{sound_reservations}} r ON r.terminal_key = terminal AND block_code = to_block AND is_active
        AND created_at <= m.received_at AND start_time <= m.received_at
    LEFT JOIN maintenance_changes c ON c.maintenance_id = r.maintenance_id AND c.received_at <= m.received_at
    GROUP BY ALL
    HAVING count(*) FILTER (change_type = 'cancel') = 0
        AND bool_or(m.received_at <= end_time OR change_type = 'extend' AND m.received_at <= new_end_time)
), judged AS (
    SELECT *, CASE
        WHEN EXISTS (FROM ops_yard_block WHERE terminal_key = terminal AND block_code = to_block AND NOT is_active)
            THEN 'inactive_block'
        WHEN lowest IS NOT NULL THEN 'under_maintenance'
        ELSE 'applied'
    END AS outcome
    FROM moves LEFT JOIN (SELECT request_id, min(maintenance_id) AS lowest FROM reserved GROUP BY 1) USING (request_id)
)
SELECT
    request_id, container_number, terminal AS terminal_key, to_block, outcome,
    if(outcome = 'under_maintenance', lowest, NULL) AS maintenance_id,
    if(
        outcome = 'applied',
        coalesce(lag(slot) OVER (PARTITION BY container_number, outcome ORDER BY request_id), stored_position),
        NULL
    ) AS from_position
FROM judged LEFT JOIN {{stored_positions}} USING (container_number)
