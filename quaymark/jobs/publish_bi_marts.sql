WITH marts(mart_name, year, teu, calls) AS (
    SELECT 'mart_port_monthly_throughput', year, total_teu, total_port_calls FROM {{mart_port_monthly_throughput}}
    UNION ALL SELECT 'mart_port_comparison_annual', year, total_teu, total_calls FROM {{mart_port_comparison_annual}}
    UNION ALL SELECT 'mart_cargo_by_route_and_direction', year, total_teu, 0 FROM {{mart_cargo_by_route_and_direction}}
    UNION ALL SELECT 'mart_carrier_market_share', year, carrier_teu, carrier_calls FROM {{mart_carrier_market_share}}
    UNION ALL SELECT 'mart_vessel_dwell_analysis', year, 0, 0 FROM {{mart_vessel_dwell_analysis}}
    UNION ALL SELECT 'mart_terminal_performance', year, total_teu, total_calls FROM {{mart_terminal_performance}}
)
SELECT mart_name, year, count(*) AS row_count, coalesce(sum(teu), 0)::BIGINT AS teu_total,
    sum(calls)::BIGINT AS call_total
FROM marts
GROUP BY ALL
