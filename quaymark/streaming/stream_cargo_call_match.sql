SELECT DISTINCT
    cargo_movement_id, port_call_id, teu_count, c.port_call_id IS NOT NULL AS matched,
    c.terminal_key AS call_terminal_key, arrival_datetime, turnaround_band
FROM fact_cargo_movements LEFT JOIN fact_port_calls c USING (port_call_id) LEFT JOIN {{call_bands}} USING (port_call_id)
