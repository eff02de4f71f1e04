SELECT
    port_key, route_key, port_name, route_name, trade_lane,
    sum(movement_count)::BIGINT AS total_movements,
    sum(total_teu)::BIGINT AS total_teu,
    round(avg(avg_waiting_hours)::DECIMAL(38, 9), 1)::DOUBLE AS avg_waiting_hours,
    round(avg(avg_turnaround_hours)::DECIMAL(38, 9), 1)::DOUBLE AS avg_turnaround_hours,
    round(avg(delay_rate_pct)::DECIMAL(38, 9), 1)::DOUBLE AS avg_delay_rate_pct,
    round(avg(congestion_index_pct)::DECIMAL(38, 9), 2)::DOUBLE AS avg_congestion_index
FROM {{mart_route_analysis}}
GROUP BY ALL
ORDER BY avg_congestion_index DESC NULLS FIRST, port_key, route_key
LIMIT 10
