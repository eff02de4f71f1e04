WITH stays AS (
    SELECT
        route_key, port_key, year, quarter,
        avg(berth_waiting_hours) AS waiting, avg(turnaround_hours) AS turnaround, sum(is_delayed) / count(*) AS delayed
    FROM {{distinct_calls}}
    GROUP BY ALL
)
SELECT
    route_key, port_key, direction_key, route.member_name AS route_name, route.trade_lane, route.origin_region,
    route.destination_region, route.avg_transit_days::INT AS avg_transit_days, port_name,
    direction.member_name AS direction_name, year, quarter,
    count(*) AS movement_count,
    sum(teu_count)::BIGINT AS total_teu,
    sum(weight_tonnes)::DECIMAL(22, 2) AS total_weight_tonnes,
    round(sum(cargo_value_usd))::DECIMAL(25, 0) AS total_value_usd,
    round(coalesce(max(waiting), 0)::DECIMAL(38, 9), 2)::DOUBLE AS avg_waiting_hours,
    round(coalesce(max(turnaround), 0)::DECIMAL(38, 9), 2)::DOUBLE AS avg_turnaround_hours,
    round(coalesce(100 * max(delayed), 0)::DECIMAL(38, 9), 1)::DOUBLE AS delay_rate_pct,
    round((avg_waiting_hours / 0.24 / nullif(max(route.avg_transit_days), 0))::DECIMAL(38, 9), 2)::DOUBLE
        AS congestion_index_pct
FROM {{dated_movements}}
JOIN dim_port USING (port_key)
LEFT JOIN stays USING (route_key, port_key, year, quarter)
JOIN dim_lookup route ON route.dimension = 'route' AND route.member_key = route_key
JOIN dim_lookup direction ON direction.dimension = 'direction' AND direction.member_key = direction_key
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12
