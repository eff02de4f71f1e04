SELECT
    delivery_id, line_no, malformed,
    try_cast(field['port_call_id'] AS BIGINT) AS port_call_id,
    try_cast(field['date_key'] AS INT) AS date_key,
    try_cast(field['port_key'] AS BIGINT) AS port_key,
    try_cast(field['terminal_key'] AS BIGINT) AS terminal_key,
    try_cast(field['vessel_key'] AS BIGINT) AS vessel_key,
    try_cast(field['carrier_key'] AS BIGINT) AS carrier_key,
    try_cast(field['ship_size_class_key'] AS BIGINT) AS ship_size_class_key,
    try_cast(field['route_key'] AS BIGINT) AS route_key,
    try_cast(field['arrival_datetime'] AS TIMESTAMP) AS arrival_datetime,
    try_cast(field['berth_datetime'] AS TIMESTAMP) AS berth_datetime,
    try_cast(field['departure_datetime'] AS TIMESTAMP) AS departure_datetime,
    try_cast(coalesce(field['berth_waiting_hours'], zero) AS DECIMAL(8, 2)) AS berth_waiting_hours,
    try_cast(coalesce(field['at_berth_hours'], zero) AS DECIMAL(8, 2)) AS at_berth_hours,
    try_cast(coalesce(field['turnaround_hours'], zero) AS DECIMAL(8, 2)) AS turnaround_hours,
    try_cast(coalesce(field['crane_moves_total'], zero) AS INT) AS crane_moves_total,
    try_cast(coalesce(field['is_delayed'], zero) AS INT) AS is_delayed,
    try_cast(coalesce(field['delay_hours'], zero) AS DECIMAL(8, 2)) AS delay_hours,
    try_cast(field['year'] AS INT) AS year,
    try_cast(field['month'] AS INT) AS month
FROM (SELECT *, if(malformed, NULL, '0') AS zero FROM {{delivered_lines}} WHERE file_stem = 'fact_port_calls')
