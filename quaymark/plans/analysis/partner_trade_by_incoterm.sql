SELECT
    country_key, country.member_name AS country_name, country.region, term.freight_responsibility, year,
    count(*) AS movement_count,
    coalesce(sum(cargo_value_usd), 0)::DECIMAL(25, 2) AS total_value_usd,
    coalesce(sum(cargo_value_usd) FILTER (direction_key = 1), 0)::DECIMAL(25, 2) AS import_value_usd,
    coalesce(sum(cargo_value_usd) FILTER (direction_key = 2), 0)::DECIMAL(25, 2) AS export_value_usd
FROM {{dated_movements}}
JOIN dim_lookup country ON country.dimension = 'country' AND country.member_key = country_key
JOIN dim_lookup term ON term.dimension = 'incoterm' AND term.member_key = incoterm_key
GROUP BY ALL
