SELECT
    port_key, year, month, total_port_calls AS total_calls, delayed_calls, avg_turnaround_hours,
    coalesce(movements, 0) AS movement_count, total_teu
FROM {{mart_port_monthly_throughput}}
LEFT JOIN (SELECT port_key, year, month, count(*) AS movements FROM {{dated_movements}} GROUP BY ALL)
    USING (port_key, year, month)
WHERE total_calls + movement_count > 0
