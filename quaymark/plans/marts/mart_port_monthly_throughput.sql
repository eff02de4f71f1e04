WITH facts AS (
    SELECT *, 1 AS is_call FROM {{distinct_calls}}
    UNION ALL BY NAME
    SELECT * FROM {{dated_movements}}
)
SELECT
    s.*,
    count(is_call) AS total_port_calls,
    count(*) FILTER (is_delayed = 1) AS delayed_calls,
    round((100 * delayed_calls / nullif(total_port_calls, 0))::DECIMAL(38, 9), 1)::DOUBLE AS delay_rate_pct,
    coalesce(round(avg(berth_waiting_hours)::DECIMAL(38, 9), 2), 0)::DOUBLE AS avg_waiting_hours,
    coalesce(round(avg(at_berth_hours)::DECIMAL(38, 9), 2), 0)::DOUBLE AS avg_berth_hours,
    coalesce(round(avg(turnaround_hours)::DECIMAL(38, 9), 2), 0)::DOUBLE AS avg_turnaround_hours,
    coalesce(round(avg(crane_moves_total)), 0)::BIGINT AS avg_crane_moves,
    coalesce(sum(teu_count), 0)::BIGINT AS total_teu,
    coalesce(sum(weight_tonnes), 0)::DECIMAL(22, 2) AS total_weight_tonnes,
    round(coalesce(sum(cargo_value_usd), 0))::DECIMAL(25, 0) AS total_cargo_value_usd,
    coalesce(sum(teu_count) FILTER (direction_key = 1), 0)::BIGINT AS import_teu,
    coalesce(sum(teu_count) FILTER (direction_key = 2), 0)::BIGINT AS export_teu,
    coalesce(sum(teu_count) FILTER (direction_key = 3), 0)::BIGINT AS transshipment_teu,
    coalesce(sum(is_hazardous), 0)::BIGINT AS hazardous_movements,
    round((import_teu / if(export_teu > 0, export_teu, NULL))::DECIMAL(38, 9), 2)::DOUBLE AS import_export_ratio
FROM {{port_months}} s LEFT JOIN facts USING (port_key, year, month)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
