WITH records(table_name, record_key, terminal_key, port_key, vessel_key, size_class) AS (
    SELECT 'fact_port_calls', port_call_id::VARCHAR, terminal_key, port_key, vessel_key, ship_size_class_key
    FROM fact_port_calls
    UNION
    SELECT 'fact_cargo_movements', cargo_movement_id::VARCHAR, terminal_key, port_key, vessel_key, ship_size_class_key
    FROM fact_cargo_movements
    UNION SELECT 'ops_yard_block', yard_block_id::VARCHAR, terminal_key, port_key, NULL, NULL FROM ops_yard_block
    UNION SELECT 'ops_container', container_number, terminal_key, port_key, NULL, NULL FROM ops_container
)
SELECT table_name, record_key, 'port_key' AS column_name, r.port_key AS row_value, t.port_key AS dimension_value
FROM records r JOIN dim_terminal t USING (terminal_key)
WHERE r.port_key != t.port_key
UNION ALL
SELECT table_name, record_key, 'ship_size_class_key', size_class, ship_size_class_key
FROM records JOIN dim_vessel USING (vessel_key)
WHERE size_class != ship_size_class_key
