WITH years AS {{mart_port_comparison_annual}}
SELECT
    p.port_key, p.port_name, a.total_teu AS teu_2022, b.total_teu AS teu_2023, c.total_teu AS teu_2024,
    a.capacity_utilisation_pct AS utilisation_pct_2022,
    b.capacity_utilisation_pct AS utilisation_pct_2023,
    c.capacity_utilisation_pct AS utilisation_pct_2024
FROM dim_port p
LEFT JOIN years a ON a.port_key = p.port_key AND a.year = 2022
LEFT JOIN years b ON b.port_key = p.port_key AND b.year = 2023
LEFT JOIN years c ON c.port_key = p.port_key AND c.year = 2024
