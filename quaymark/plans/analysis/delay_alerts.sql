SELECT DISTINCT
    port_call_id, port_name, vessel_name, terminal_key, arrival_datetime, turnaround_hours,
    (turnaround_hours - 72)::DECIMAL(8, 2) AS hours_over
FROM fact_port_calls LEFT JOIN dim_port USING (port_key) LEFT JOIN dim_vessel USING (vessel_key)
WHERE is_delayed = 1 AND turnaround_hours > 72
