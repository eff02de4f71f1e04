WITH requests AS (
    SELECT *, concat_ws(':', to_block, to_row, to_bay, to_tier) AS slot FROM {{accepted_requests}}
)
SELECT
    request_id, container_number, if(endpoint = 'container', NULL, port_call_id) AS port_call_id,
    logged_type AS event_type,
    CASE endpoint
        WHEN 'position' THEN coalesce(lag(slot) OVER (PARTITION BY container_number, endpoint ORDER BY request_id),
            stored_position)
        WHEN 'event' THEN from_position
    END AS from_position,
    CASE endpoint WHEN 'position' THEN slot WHEN 'event' THEN to_position END AS to_position,
    operator, if(endpoint = 'event', event_timestamp, received_at) AS event_timestamp, received_at AS created_at
FROM requests LEFT JOIN {{stored_positions}} USING (container_number)
