SELECT
    port_key, port_name, year,
    coalesce(sum(teu_count) FILTER (direction_key = 1), 0)::BIGINT AS annual_import_teu,
    coalesce(sum(teu_count) FILTER (direction_key = 2), 0)::BIGINT AS annual_export_teu,
    coalesce(sum(teu_count) FILTER (direction_key = 3), 0)::BIGINT AS annual_transshipment_teu,
    round((annual_import_teu / nullif(annual_export_teu, 0))::DECIMAL(38, 9), 2)::DOUBLE AS import_export_ratio
FROM {{port_months}}
SEMI JOIN fact_port_calls USING (port_key, year, month)
LEFT JOIN {{dated_movements}} USING (port_key, year, month)
GROUP BY 1, 2, 3
