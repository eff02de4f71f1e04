WITH months AS (SELECT *, make_date(year, month, 1) AS start FROM {{mart_port_monthly_throughput}})
SELECT port_key, port_name, year, month, total_port_calls AS total_calls, avg_turnaround_hours, total_teu
FROM months
WHERE date_diff('month', start, (SELECT max(start) FROM months WHERE total_port_calls > 0)) BETWEEN 0 AND 11
