SELECT
    port_key, port_name, year, month, month_name, quarter, total_teu, total_port_calls AS total_calls,
    round((100 * total_teu / nullif(avg(total_teu) OVER (PARTITION BY port_key, year), 0))::DECIMAL(38, 9), 1)::DOUBLE
        AS seasonality_index
FROM {{mart_port_monthly_throughput}}
WHERE total_port_calls > 0
