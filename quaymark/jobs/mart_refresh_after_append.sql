WITH committed AS (
    SELECT delivery_id FROM {{warehouse_append_deliveries}} WHERE outcome = 'committed'
), calls AS (
    SELECT DISTINCT * FROM fact_port_calls
    UNION ALL BY NAME SELECT * FROM {{csv_scan_port_calls}} JOIN committed USING (delivery_id)
), movements AS (
    SELECT DISTINCT * FROM fact_cargo_movements
    UNION ALL BY NAME SELECT * FROM {{delivered_movements}} JOIN committed USING (delivery_id)
), facts AS (
    SELECT port_key, year, month, delivery_id IS NOT NULL AS is_new, 1 AS calls, 0 AS teu FROM calls
    UNION ALL
    SELECT port_key, year, month, delivery_id IS NOT NULL, 0, coalesce(teu_count, 0)
    FROM movements JOIN {{calendar_build}} USING (date_key)
)
SELECT
    port_key, year, month, sum(calls) FILTER (is_new)::BIGINT AS calls_added,
    sum(teu) FILTER (is_new)::BIGINT AS teu_added,
    sum(calls)::BIGINT AS total_calls, sum(teu)::BIGINT AS total_teu
FROM facts
GROUP BY ALL
HAVING bool_or(is_new)
