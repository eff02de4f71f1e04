-- Every value that a foreign key may take, as text.
SELECT 'port_key' AS column_name, port_key::VARCHAR AS key_value FROM dim_port
UNION SELECT 'terminal_key', terminal_key::VARCHAR FROM dim_terminal
UNION SELECT 'vessel_key', vessel_key::VARCHAR FROM dim_vessel
UNION SELECT 'port_call_id', port_call_id::VARCHAR FROM fact_port_calls
UNION SELECT 'container_number', container_number FROM ops_container
UNION SELECT 'date_key', date_key::VARCHAR FROM {{calendar_build}}
UNION SELECT dimension || '_key', member_key::VARCHAR FROM dim_lookup
