WITH latest AS (
    SELECT
        container_number, arg_max(status, request_id) AS new_status,
        arg_max((port_key, terminal_key), request_id) FILTER (endpoint = 'container') AS place,
        arg_max((to_block, to_row, to_bay, to_tier), request_id) FILTER (endpoint = 'position') AS slot
    FROM {{accepted_requests}} JOIN {{event_statuses}} statuses ON statuses.event_type = logged_type
    GROUP BY ALL
)
SELECT c.* REPLACE (
    coalesce(new_status, status) AS status,
    coalesce(slot[1], current_block) AS current_block, coalesce(slot[2], current_row) AS current_row,
    coalesce(slot[3], current_bay) AS current_bay, coalesce(slot[4], current_tier) AS current_tier,
    coalesce(place[1], port_key) AS port_key, coalesce(place[2], terminal_key) AS terminal_key
)
FROM {{registered_containers}} c LEFT JOIN latest USING (container_number)
