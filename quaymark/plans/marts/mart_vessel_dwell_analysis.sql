SELECT
    port_call_id, arrival_datetime, departure_datetime, port_name, terminal_name, terminal_type,
    vessel_name, vessel_type, teu_capacity, deadweight_tonnes, size.member_name AS ship_size_class,
    carrier.member_name AS carrier_name, carrier.alliance, route.member_name AS route_name, route.trade_lane,
    day.year, day.quarter, day.month, month_name, season_name, is_public_holiday,
    berth_waiting_hours, at_berth_hours, turnaround_hours, crane_moves_total, is_delayed, delay_hours,
    round((crane_moves_total / nullif(at_berth_hours, 0))::DECIMAL(38, 9), 1)::DOUBLE AS crane_moves_per_hour,
    if(turnaround_hours IS NULL, 'Very Slow (>72h)', band.turnaround_band) AS turnaround_band
FROM {{distinct_calls}} c
JOIN {{call_bands}} band USING (port_call_id)
JOIN {{calendar_build}} day USING (date_key)
JOIN dim_port USING (port_key)
JOIN dim_terminal USING (terminal_key)
JOIN dim_vessel USING (vessel_key)
JOIN dim_lookup size ON size.dimension = 'ship_size_class' AND size.member_key = c.ship_size_class_key
JOIN dim_lookup carrier ON carrier.dimension = 'carrier' AND carrier.member_key = carrier_key
JOIN dim_lookup route ON route.dimension = 'route' AND route.member_key = route_key
