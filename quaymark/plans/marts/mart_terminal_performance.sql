WITH cargo AS (
    SELECT terminal_key, year, quarter, sum(teu_count) AS teu, sum(weight_tonnes) AS tonnes
    FROM {{dated_movements}}
    GROUP BY ALL
)
SELECT
    c.port_key, terminal_key, port_name, terminal_name, terminal_type, t.crane_count::INT AS crane_count, year, quarter,
    count(*) AS total_calls,
    coalesce(max(teu), 0)::BIGINT AS total_teu,
    coalesce(max(tonnes), 0)::DECIMAL(22, 2) AS total_weight_tonnes,
    round(avg(berth_waiting_hours)::DECIMAL(38, 9), 2)::DOUBLE AS avg_waiting_hours,
    round(avg(at_berth_hours)::DECIMAL(38, 9), 2)::DOUBLE AS avg_berth_hours,
    round(avg(turnaround_hours)::DECIMAL(38, 9), 2)::DOUBLE AS avg_turnaround_hours,
    round(avg(crane_moves_total))::BIGINT AS avg_crane_moves,
    CASE WHEN max(t.crane_count) > 0 AND avg_berth_hours > 0
        THEN round((avg_crane_moves / (max(t.crane_count) * avg_berth_hours))::DECIMAL(38, 9), 2)::DOUBLE
    END AS crane_moves_per_crane_per_hour,
    round(avg(if(is_delayed = 1, 100, 0))::DECIMAL(38, 9), 1)::DOUBLE AS delay_rate_pct
FROM {{distinct_calls}} c
JOIN dim_port USING (port_key)
JOIN dim_terminal t USING (terminal_key)
LEFT JOIN cargo USING (terminal_key, year, quarter)
WHERE quarter IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
