WITH movements AS (
    SELECT DISTINCT
        cargo_movement_id, cargo_category, coalesce(m.teu_count, 0) AS teu_count,
        coalesce(m.unit_count, 0) AS unit_count,
        coalesce(m.weight_tonnes, 0.00) AS weight_tonnes,
        round((coalesce(m.weight_tonnes, 0) / if(m.teu_count > 0, m.teu_count, NULL))::DECIMAL(38, 9), 2)::DOUBLE
            AS tonnes_per_teu
    FROM fact_cargo_movements m LEFT JOIN dim_lookup ON dimension = 'cargo_type' AND member_key = cargo_type_key
), findings AS (
    SELECT 'weight_per_teu' AS rule_name, * FROM movements WHERE tonnes_per_teu < 8 OR tonnes_per_teu > 25
    UNION ALL SELECT 'units_differ', * FROM movements WHERE cargo_category = 'Container' AND unit_count != teu_count
    UNION ALL SELECT 'teu_without_containers', * FROM movements WHERE cargo_category IN ('Bulk', 'RoRo')
        AND teu_count != 0
)
SELECT cargo_movement_id, rule_name, teu_count, unit_count, weight_tonnes, tonnes_per_teu FROM findings
