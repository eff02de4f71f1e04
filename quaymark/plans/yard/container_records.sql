-- The master as the yard service shows it.
SELECT * EXCLUDE (vessel_key) REPLACE (
    size_feet::INT AS size_feet, current_row::INT AS current_row, current_bay::INT AS current_bay,
    current_tier::INT AS current_tier
)
FROM ops_container
