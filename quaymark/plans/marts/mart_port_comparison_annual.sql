WITH facts AS (
    SELECT *, 1 AS is_call FROM {{distinct_calls}}
    UNION ALL BY NAME
    SELECT * FROM {{dated_movements}}
)
SELECT
    port_key, port_name, country_name, continent, port_type, year,
    count(is_call) AS total_calls,
    coalesce(sum(teu_count), 0)::BIGINT AS total_teu,
    coalesce(sum(weight_tonnes), 0)::DECIMAL(22, 2) AS total_weight_tonnes,
    round(coalesce(sum(cargo_value_usd), 0))::DECIMAL(25, 0) AS total_cargo_value_usd,
    round(avg(berth_waiting_hours)::DECIMAL(38, 9), 2)::DOUBLE AS avg_waiting_hours,
    round(avg(turnaround_hours)::DECIMAL(38, 9), 2)::DOUBLE AS avg_turnaround_hours,
    round(avg(crane_moves_total))::BIGINT AS avg_crane_moves,
    round((100 * count(*) FILTER (is_delayed = 1) / total_calls)::DECIMAL(38, 9), 1)::DOUBLE AS delay_rate_pct,
    round((100 * total_teu / nullif(max(annual_capacity_teu), 0))::DECIMAL(38, 9),
        1)::DOUBLE AS capacity_utilisation_pct
FROM facts JOIN dim_port USING (port_key)
GROUP BY 1, 2, 3, 4, 5, 6
HAVING total_calls > 0
