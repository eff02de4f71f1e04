SELECT
    port_key, terminal_key, port_name, terminal_name, terminal_type, crane_count,
    sum(q.total_calls)::BIGINT AS total_calls,
    round(avg(q.avg_turnaround_hours)::DECIMAL(38, 9), 1)::DOUBLE AS avg_turnaround_hours,
    round(avg(q.avg_waiting_hours)::DECIMAL(38, 9), 1)::DOUBLE AS avg_waiting_hours,
    round(avg(q.avg_berth_hours)::DECIMAL(38, 9), 1)::DOUBLE AS avg_berth_hours,
    round(avg(crane_moves_per_crane_per_hour)::DECIMAL(38, 9), 2)::DOUBLE AS avg_crane_productivity,
    round(avg(delay_rate_pct)::DECIMAL(38, 9), 1)::DOUBLE AS avg_delay_rate_pct,
    rank() OVER (PARTITION BY port_key ORDER BY avg(q.avg_turnaround_hours)::DECIMAL(38, 9))::INT AS efficiency_rank
FROM {{mart_terminal_performance}} q
GROUP BY 1, 2, 3, 4, 5, 6
