SELECT DISTINCT *
FROM (
    SELECT
        cargo_movement_id, port_call_id,
        unnest(['date_key', 'port_key', 'terminal_key', 'vessel_key', 'carrier_key',
            'ship_size_class_key']) AS column_name,
        unnest([m.date_key, m.port_key, m.terminal_key, m.vessel_key, m.carrier_key,
            m.ship_size_class_key]) AS movement_value,
        unnest([c.date_key, c.port_key, c.terminal_key, c.vessel_key, c.carrier_key,
            c.ship_size_class_key]) AS call_value
    FROM fact_cargo_movements m JOIN fact_port_calls c USING (port_call_id)
)
WHERE movement_value IS DISTINCT FROM call_value
