WITH facts AS (
    SELECT *, 1 AS is_call FROM {{distinct_calls}} WHERE year BETWEEN 2022 AND 2024 AND quarter IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM {{dated_movements}}
)
SELECT
    port_key, year, quarter, count(is_call) AS total_calls, coalesce(sum(teu_count), 0)::BIGINT AS total_teu,
    round((100 * count(*) FILTER (is_delayed = 1) / nullif(total_calls, 0))::DECIMAL(38, 9),
        1)::DOUBLE AS delay_rate_pct,
    round(avg(turnaround_hours)::DECIMAL(38, 9), 2)::DOUBLE AS avg_turnaround_hours
FROM facts SEMI JOIN dim_port USING (port_key)
GROUP BY CUBE (port_key, year, quarter)
HAVING count(*) > 0
