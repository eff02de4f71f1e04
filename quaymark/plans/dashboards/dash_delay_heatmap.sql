SELECT
    port_key, port_name, year,
    rates[1] AS month_01, rates[2] AS month_02, rates[3] AS month_03, rates[4] AS month_04,
    rates[5] AS month_05, rates[6] AS month_06, rates[7] AS month_07, rates[8] AS month_08,
    rates[9] AS month_09, rates[10] AS month_10, rates[11] AS month_11, rates[12] AS month_12
FROM (
    SELECT port_key, port_name, year, list(delay_rate_pct ORDER BY month) AS rates
    FROM {{mart_port_monthly_throughput}}
    GROUP BY ALL
)
