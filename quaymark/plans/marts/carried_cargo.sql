-- Each movement with the port, carrier and year of its call, where all three are known.
SELECT DISTINCT
    cargo_movement_id, port_call_id, teu_count, weight_tonnes, port_name, member_name AS carrier_name, alliance,
    day.year
FROM fact_cargo_movements
JOIN {{distinct_calls}} c USING (port_call_id)
JOIN {{calendar_build}} day ON day.date_key = c.date_key
JOIN dim_port ON dim_port.port_key = c.port_key
JOIN dim_lookup ON dimension = 'carrier' AND member_key = c.carrier_key
