-- The data lines of the delivered cargo files as typed rows.
SELECT
    delivery_id, line_no, malformed,
    try_cast(field['cargo_movement_id'] AS BIGINT) AS cargo_movement_id,
    try_cast(field['port_call_id'] AS BIGINT) AS port_call_id,
    try_cast(field['date_key'] AS INT) AS date_key,
    try_cast(field['port_key'] AS BIGINT) AS port_key,
    try_cast(field['terminal_key'] AS BIGINT) AS terminal_key,
    try_cast(field['vessel_key'] AS BIGINT) AS vessel_key,
    try_cast(field['carrier_key'] AS BIGINT) AS carrier_key,
    try_cast(field['cargo_type_key'] AS BIGINT) AS cargo_type_key,
    try_cast(field['direction_key'] AS BIGINT) AS direction_key,
    try_cast(field['country_key'] AS BIGINT) AS country_key,
    try_cast(field['route_key'] AS BIGINT) AS route_key,
    try_cast(field['incoterm_key'] AS BIGINT) AS incoterm_key,
    try_cast(field['ship_size_class_key'] AS BIGINT) AS ship_size_class_key,
    try_cast(coalesce(field['teu_count'], zero) AS INT) AS teu_count,
    try_cast(coalesce(field['weight_tonnes'], zero) AS DECIMAL(12, 2)) AS weight_tonnes,
    try_cast(coalesce(field['unit_count'], zero) AS INT) AS unit_count,
    try_cast(coalesce(field['cargo_value_usd'], zero) AS DECIMAL(15, 2)) AS cargo_value_usd,
    try_cast(coalesce(field['is_hazardous'], zero) AS INT) AS is_hazardous
FROM (SELECT *, if(malformed, NULL, '0') AS zero FROM {{delivered_lines}} WHERE file_stem = 'fact_cargo_movements')
