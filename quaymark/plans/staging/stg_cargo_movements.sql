WITH movements AS (
    SELECT DISTINCT * REPLACE (
        coalesce(teu_count, 0) AS teu_count, coalesce(weight_tonnes, 0.00) AS weight_tonnes,
        coalesce(unit_count, 0) AS unit_count, coalesce(cargo_value_usd, 0.00) AS cargo_value_usd,
        coalesce(is_hazardous, 0)::INT AS is_hazardous
    )
    FROM fact_cargo_movements
)
SELECT
    movements.*,
    round((weight_tonnes / if(teu_count > 0, teu_count, NULL))::DECIMAL(38, 9), 2)::DOUBLE AS tonnes_per_teu,
    ['High Value (≥$10M)', 'Medium Value ($1M–$10M)', 'Standard ($100k–$1M)', 'Low Value (<$100k)'][
        1 + len([bound FOR bound IN [10000000, 1000000, 100000] IF cargo_value_usd < bound])
    ] AS cargo_value_tier,
    if(
        cargo_type_key BETWEEN 1 AND 8,
        ['Container', 'Container', 'Reefer', 'Dry Bulk', 'Liquid Bulk', 'RoRo', 'Break Bulk',
            'Hazardous'][cargo_type_key],
        'Other'
    ) AS cargo_family,
    is_weekend, is_public_holiday, season_name, turnaround_band, region AS port_region
FROM movements
JOIN {{call_bands}} USING (port_call_id)
JOIN {{calendar_build}} USING (date_key)
JOIN dim_port USING (port_key)
