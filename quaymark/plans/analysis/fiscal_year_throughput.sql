WITH days AS (
    FROM {{calendar_build}}
), facts AS (
    SELECT port_key, unnest((SELECT list(date_key) FROM days)) AS date_key, 1 AS is_day FROM dim_port
    UNION ALL BY NAME
    SELECT port_key, date_key, 1 AS is_call FROM {{distinct_calls}}
    UNION ALL BY NAME
    SELECT DISTINCT * FROM fact_cargo_movements
), years AS (
    SELECT
        port_key, port_name, fiscal_year, count(is_day)::INT AS day_count, count(is_call) AS total_calls,
        coalesce(sum(teu_count), 0)::BIGINT AS total_teu,
        round((total_teu / day_count)::DECIMAL(38, 9), 2)::DOUBLE AS teu_per_day
    FROM facts JOIN days USING (date_key) JOIN dim_port USING (port_key)
    GROUP BY 1, 2, 3
)
SELECT own.*, round((100 * (own.teu_per_day / prior.teu_per_day - 1))::DECIMAL(38, 9), 1)::DOUBLE AS growth_pct
FROM years own
LEFT JOIN years prior
    ON prior.port_key = own.port_key AND prior.fiscal_year = own.fiscal_year - 1 AND prior.teu_per_day > 0
