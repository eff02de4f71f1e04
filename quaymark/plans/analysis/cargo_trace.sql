SELECT DISTINCT
    cargo_movement_id, m.port_call_id, arrival_datetime, port_name, terminal_name, vessel_name,
    carrier.member_name AS carrier_name, route.member_name AS route_name,
    direction.member_name AS direction_name, cargo.member_name AS cargo_type_name,
    teu_count, weight_tonnes, unit_count, cargo_value_usd, is_hazardous::INT AS is_hazardous,
    CASE
        WHEN c.port_call_id IS NULL THEN 'call'
        WHEN p.port_key IS NULL THEN 'port'
        WHEN t.terminal_key IS NULL THEN 'terminal'
        WHEN v.vessel_key IS NULL THEN 'vessel'
        WHEN carrier.member_key IS NULL THEN 'carrier'
        WHEN route.member_key IS NULL THEN 'route'
        WHEN direction.member_key IS NULL THEN 'direction'
        WHEN cargo.member_key IS NULL THEN 'cargo_type'
    END AS broken_link
FROM fact_cargo_movements m
LEFT JOIN fact_port_calls c ON c.port_call_id = m.port_call_id
LEFT JOIN dim_port p ON p.port_key = c.port_key
LEFT JOIN dim_terminal t ON t.terminal_key = c.terminal_key
LEFT JOIN dim_vessel v ON v.vessel_key = c.vessel_key
LEFT JOIN dim_lookup carrier ON carrier.dimension = 'carrier' AND carrier.member_key = c.carrier_key
LEFT JOIN dim_lookup route ON route.dimension = 'route' AND route.member_key = m.route_key
LEFT JOIN dim_lookup direction ON direction.dimension = 'direction' AND direction.member_key = m.direction_key
LEFT JOIN dim_lookup cargo ON cargo.dimension = 'cargo_type' AND cargo.member_key = m.cargo_type_key
