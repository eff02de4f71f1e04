SELECT carrier_name, count(*) AS total_calls, avg(turnaround_hours) AS avg_turnaround_hours,
    avg(is_delayed) AS delay_rate
FROM {{mart_vessel_dwell_analysis}}
GROUP BY ALL
