WITH facts AS (
    SELECT *, 1 AS is_call FROM {{distinct_calls}}
    UNION ALL BY NAME
    SELECT * FROM {{dated_movements}}
)
SELECT
    carrier_key, ship_size_class_key, port_key, carrier.member_name AS carrier_name, carrier.alliance,
    carrier.hq_country, size.member_name AS ship_size_class, port_name, year,
    count(is_call) AS total_calls,
    sum(is_delayed)::BIGINT AS delayed_calls,
    round((100 * delayed_calls / total_calls)::DECIMAL(38, 9), 1)::DOUBLE AS delay_rate_pct,
    round(avg(berth_waiting_hours)::DECIMAL(38, 9), 2)::DOUBLE AS avg_waiting_hours,
    round(avg(at_berth_hours)::DECIMAL(38, 9), 2)::DOUBLE AS avg_berth_hours,
    round(avg(turnaround_hours)::DECIMAL(38, 9), 2)::DOUBLE AS avg_turnaround_hours,
    round(avg(delay_hours)::DECIMAL(38, 9), 2)::DOUBLE AS avg_delay_hours,
    round(avg(crane_moves_total))::BIGINT AS avg_crane_moves,
    coalesce(sum(teu_count), 0)::BIGINT AS total_teu,
    coalesce(sum(weight_tonnes), 0)::DECIMAL(22, 2) AS total_weight_tonnes,
    round(total_teu / total_calls)::BIGINT AS avg_teu_per_call
FROM facts
JOIN dim_port USING (port_key)
JOIN dim_lookup carrier ON carrier.dimension = 'carrier' AND carrier.member_key = carrier_key
JOIN dim_lookup size ON size.dimension = 'ship_size_class' AND size.member_key = ship_size_class_key
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
HAVING total_calls > 0
