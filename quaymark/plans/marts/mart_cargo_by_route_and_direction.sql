SELECT
    port_name, country_name, route_name, trade_lane, direction_name, cargo_type_name, cargo_category, year, quarter,
    count(*) AS movement_count,
    sum(teu_count)::BIGINT AS total_teu,
    sum(weight_tonnes)::DECIMAL(22, 2) AS total_weight_tonnes,
    round(sum(cargo_value_usd))::DECIMAL(25, 0) AS total_cargo_value_usd,
    sum(is_hazardous)::BIGINT AS hazardous_movement_count
FROM {{named_movements}}
GROUP BY ALL
