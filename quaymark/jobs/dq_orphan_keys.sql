WITH foreign_keys AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE regexp_full_match(table_name, 'dim_terminal|dim_vessel|fact_.*|ops_.*')
        AND regexp_full_match(column_name, '.*_key|port_call_id|container_number') AND ordinal_position > 1
), records AS (
    SELECT 'dim_terminal' AS table_name, * FROM dim_terminal
    UNION ALL BY NAME SELECT 'dim_vessel' AS table_name, * FROM dim_vessel
    UNION ALL BY NAME SELECT DISTINCT 'fact_port_calls' AS table_name, * FROM fact_port_calls
    UNION ALL BY NAME SELECT DISTINCT 'fact_cargo_movements' AS table_name, * FROM fact_cargo_movements
    UNION ALL BY NAME SELECT 'ops_yard_block' AS table_name, * FROM ops_yard_block
    UNION ALL BY NAME SELECT 'ops_container' AS table_name, * FROM ops_container
    UNION ALL BY NAME SELECT DISTINCT 'ops_container_event' AS table_name, * FROM ops_container_event
    UNION ALL BY NAME SELECT DISTINCT 'ops_maintenance_block' AS table_name, * FROM ops_maintenance_block
), cells AS (
    UNPIVOT (SELECT table_name, COLUMNS('_key$|^port_call_id$|^container_number$')::VARCHAR FROM records)
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE key_value
)
SELECT
    table_name, column_name, count(cells.key_value) AS checked_rows,
    count(cells.key_value) FILTER (parents.key_value IS NULL) AS orphan_rows,
    count(DISTINCT cells.key_value) FILTER (parents.key_value IS NULL) AS orphan_values
FROM foreign_keys
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN {{parent_keys}} parents USING (column_name, key_value)
GROUP BY ALL
