SELECT
    port_key, port_name, year, total_calls, total_teu,
    round(total_teu * 0.001, 1)::DOUBLE AS total_teu_k,
    round(total_weight_tonnes * 0.000001, 2)::DOUBLE AS total_weight_mt,
    round(total_cargo_value_usd * 0.000000001, 2)::DOUBLE AS total_value_bln_usd,
    delay_rate_pct, avg_turnaround_hours
FROM {{mart_port_comparison_annual}}
