WITH days AS (
    SELECT date_key, if(is_public_holiday = 1, 'holiday', if(is_weekend = 1, 'weekend', 'workday')) AS day_type
    FROM {{calendar_build}}
), facts AS (
    SELECT port_key, unnest((SELECT list(date_key) FROM days)) AS date_key, 1 AS is_day FROM dim_port
    UNION ALL BY NAME
    SELECT *, 1 AS is_call FROM {{distinct_calls}}
    UNION ALL BY NAME
    SELECT DISTINCT * FROM fact_cargo_movements
)
SELECT
    port_key, day_type, count(is_day)::INT AS day_count, count(is_call) AS total_calls,
    100 * count(*) FILTER (is_delayed = 1) / nullif(total_calls, 0) AS delay_rate_pct,
    avg(berth_waiting_hours) AS avg_waiting_hours, avg(turnaround_hours) AS avg_turnaround_hours,
    coalesce(sum(teu_count), 0) / day_count AS teu_per_day
FROM facts JOIN days USING (date_key) SEMI JOIN dim_port USING (port_key)
GROUP BY 1, 2
