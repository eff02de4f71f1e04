SELECT
    visual,
    if(visual != 'direction', port_name, NULL) AS port_name,
    if(visual = 'direction', direction_name, NULL) AS direction_name,
    if(visual = 'cargo_mix', cargo_category, NULL) AS cargo_category,
    if(visual = 'hazardous_trend', year, NULL) AS year,
    if(visual = 'hazardous_trend', quarter, NULL) AS quarter,
    count(*) AS movement_count,
    sum(teu_count)::BIGINT AS total_teu,
    sum(weight_tonnes)::DECIMAL(22, 2) AS total_weight_tonnes,
    sum(cargo_value_usd)::DECIMAL(25, 2) AS total_cargo_value_usd,
    sum(is_hazardous)::BIGINT AS hazardous_movement_count
FROM (SELECT *, unnest(['direction', 'cargo_mix', 'value_weight', 'hazardous_trend']) AS visual
    FROM {{named_movements}})
GROUP BY 1, 2, 3, 4, 5, 6
