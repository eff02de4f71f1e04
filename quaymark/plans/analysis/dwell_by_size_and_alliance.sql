SELECT
    ship_size_class, alliance, count(*) AS group_count,
    round(avg(avg_berth_hours)::DECIMAL(38, 9), 1)::DOUBLE AS avg_berth_hours,
    round(avg(avg_turnaround_hours)::DECIMAL(38, 9), 1)::DOUBLE AS avg_turnaround_hours,
    round(avg(avg_waiting_hours)::DECIMAL(38, 9), 1)::DOUBLE AS avg_waiting_hours,
    round(avg(delay_rate_pct)::DECIMAL(38, 9), 1)::DOUBLE AS avg_delay_rate_pct,
    round(avg(avg_teu_per_call))::BIGINT AS avg_teu_per_call
FROM {{mart_vessel_performance}}
GROUP BY ALL
