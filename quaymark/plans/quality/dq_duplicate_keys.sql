WITH keys(table_name, key_column, key_value) AS (
    SELECT 'dim_port', 'port_key', port_key::VARCHAR FROM dim_port
    UNION ALL SELECT 'dim_port', 'port_code', port_code FROM dim_port
    UNION ALL SELECT 'dim_terminal', 'terminal_key', terminal_key::VARCHAR FROM dim_terminal
    UNION ALL SELECT 'dim_terminal', 'terminal_code', terminal_code FROM dim_terminal
    UNION ALL SELECT 'dim_vessel', 'vessel_key', vessel_key::VARCHAR FROM dim_vessel
    UNION ALL SELECT 'dim_vessel', 'imo_number', imo_number::VARCHAR FROM dim_vessel
    UNION ALL SELECT 'dim_lookup', 'member_code', dimension || ':' || member_code FROM dim_lookup
    UNION ALL SELECT 'fact_port_calls', 'port_call_id', port_call_id::VARCHAR FROM fact_port_calls
    UNION ALL SELECT 'fact_cargo_movements', 'cargo_movement_id', cargo_movement_id::VARCHAR FROM fact_cargo_movements
    UNION ALL SELECT 'ops_yard_block', 'yard_block_id', yard_block_id::VARCHAR FROM ops_yard_block
    UNION ALL SELECT 'ops_yard_block', 'block_code', terminal_key || ':' || block_code FROM ops_yard_block
    UNION ALL SELECT 'ops_container', 'container_number', container_number FROM ops_container
    UNION ALL SELECT 'ops_container_event', 'event_id', event_id::VARCHAR FROM ops_container_event
    UNION ALL SELECT 'ops_maintenance_block', 'maintenance_id', maintenance_id::VARCHAR FROM ops_maintenance_block
)
SELECT *, count(*) AS row_count FROM keys GROUP BY ALL HAVING row_count > 1
