WITH tests(table_name, record_key, passed) AS (
    SELECT 'fact_port_calls', port_call_id::VARCHAR, MAP {
        'berth_datetime': berth_datetime >= arrival_datetime,
        'departure_datetime': departure_datetime >= berth_datetime,
        'berth_waiting_hours': berth_waiting_hours >= 0, 'at_berth_hours': at_berth_hours >= 0,
        'is_delayed': is_delayed IN (0, 1)
    } FROM fact_port_calls
    UNION ALL SELECT 'fact_cargo_movements', cargo_movement_id::VARCHAR, MAP {
        'teu_count': teu_count >= 0, 'weight_tonnes': weight_tonnes >= 0, 'cargo_value_usd': cargo_value_usd >= 0,
        'is_hazardous': is_hazardous IN (0, 1)
    } FROM fact_cargo_movements
    UNION ALL SELECT 'ops_maintenance_block', maintenance_id::VARCHAR, MAP {'end_time': end_time > start_time}
    FROM ops_maintenance_block
    UNION ALL SELECT 'ops_yard_block', yard_block_id::VARCHAR, MAP {
        'row_count': row_count > 0, 'bay_count': bay_count > 0, 'tier_count': tier_count > 0,
        'block_type': block_type IN ('import', 'export', 'reefer', 'hazmat', 'empty')
    } FROM ops_yard_block
    UNION ALL SELECT 'ops_container', container_number, MAP {
        'size_feet': size_feet IN (20, 40, 45, 48),
        'status': status IN ('pre-advised', 'on-terminal', 'in-yard', 'at-quay', 'loaded', 'departed', 'on-hold'),
        'current_row': current_row > 0, 'current_bay': current_bay > 0, 'current_tier': current_tier > 0,
        'cargo_value_usd': cargo_value_usd >= 0
    } FROM ops_container
    UNION ALL SELECT 'ops_container_event', event_id::VARCHAR, MAP {'event_type': false}
    FROM ops_container_event ANTI JOIN {{event_statuses}} USING (event_type)
)
SELECT DISTINCT table_name, record_key, test.key AS column_name
FROM (SELECT table_name, record_key, unnest(map_entries(passed)) AS test FROM tests)
WHERE NOT test.value
