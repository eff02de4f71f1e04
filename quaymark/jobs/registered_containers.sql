-- The stored containers, and the new ones as their first gate-in makes them.
SELECT * FROM {{container_records}}
UNION ALL BY NAME
SELECT
    container_number, iso_type_code, size_feet, carrier_key, is_hazardous IS TRUE AS is_hazardous,
    is_reefer IS TRUE AS is_reefer, coalesce(cargo_value_usd, 0.00) AS cargo_value_usd, received_at AS created_at
FROM {{accepted_requests}}
WHERE NOT is_stored
QUALIFY request_id = min(request_id) OVER (PARTITION BY container_number)
