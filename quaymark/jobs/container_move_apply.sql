WITH moves AS (
    SELECT
        request_id, container_number,
        CASE
            WHEN NOT fields_fit THEN 'invalid'
            WHEN NOT is_stored THEN 'unknown_container'
            WHEN NOT keys_known THEN 'unknown_call'
            ELSE 'accepted'
        END AS outcome,
        if(outcome = 'accepted', concat_ws(':', to_block, to_row, to_bay, to_tier), NULL) AS slot
    FROM {{checked_requests}}
    WHERE endpoint = 'position'
)
SELECT
    request_id, container_number, outcome,
    CASE WHEN outcome = 'accepted'
        THEN coalesce(lag(slot) OVER (PARTITION BY container_number, outcome ORDER BY request_id), stored_position)
    END AS from_position,
    slot AS to_position
FROM moves LEFT JOIN {{stored_positions}} USING (container_number)
