SELECT
    event_id, container_number, lag(event_id) OVER history AS previous_event_id,
    lag(to_position) OVER history AS expected_position, from_position
FROM (SELECT DISTINCT * FROM ops_container_event)
WHERE event_type IN ('shift', 'maintenance-block') AND to_position IS NOT NULL
WINDOW history AS (PARTITION BY container_number ORDER BY event_timestamp, event_id)
QUALIFY previous_event_id IS NOT NULL AND from_position IS DISTINCT FROM expected_position
