WITH required AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE table_name IN ('fact_port_calls', 'fact_cargo_movements', 'ops_maintenance_block')
), records AS (
    SELECT DISTINCT 'fact_port_calls' AS table_name, port_call_id AS id, COLUMNS(*) IS NULL FROM fact_port_calls
    UNION ALL BY NAME
    SELECT DISTINCT 'fact_cargo_movements' AS table_name, cargo_movement_id AS id, COLUMNS(*) IS NULL
    FROM fact_cargo_movements
    UNION ALL BY NAME
    SELECT DISTINCT 'ops_maintenance_block' AS table_name, maintenance_id AS id, COLUMNS(*) IS NULL
    FROM ops_maintenance_block
), cells AS (
    UNPIVOT records ON COLUMNS(* EXCLUDE (table_name, id)) INTO NAME column_name VALUE is_missing
)
SELECT
    table_name, column_name, count(id) AS row_count, count(*) FILTER (is_missing) AS null_count,
    min(id) FILTER (is_missing) AS first_bad_id
FROM required LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
