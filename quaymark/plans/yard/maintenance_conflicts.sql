SELECT DISTINCT event_id, maintenance_id, container_number, terminal_key, block_code, event_timestamp
FROM ops_container_event JOIN ops_container USING (container_number) JOIN ops_maintenance_block USING (terminal_key)
WHERE is_active AND to_position LIKE '%:%' AND split_part(to_position, ':', 1) = block_code
    AND event_timestamp BETWEEN start_time AND end_time
