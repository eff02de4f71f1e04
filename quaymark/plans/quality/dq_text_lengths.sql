WITH limits(table_name, column_name, length_limit) AS (
    VALUES
        ('dim_vessel', 'vessel_name', 100), ('dim_vessel', 'vessel_type', 50), ('dim_vessel', 'flag_country', 50),
        ('ops_yard_block', 'block_code', 10),
        ('ops_container', 'container_number', 11), ('ops_container', 'iso_type_code', 4),
        ('ops_container', 'status', 20), ('ops_container', 'current_block', 10),
        ('ops_container_event', 'container_number', 11), ('ops_container_event', 'from_position', 50),
        ('ops_container_event', 'to_position', 50), ('ops_container_event', 'operator', 100),
        ('ops_maintenance_block', 'block_code', 10), ('ops_maintenance_block', 'reason', 255),
        ('ops_maintenance_block', 'operator', 100)
), records AS (
    SELECT 'dim_vessel' AS table_name, * FROM dim_vessel
    UNION ALL BY NAME SELECT 'ops_yard_block' AS table_name, * FROM ops_yard_block
    UNION ALL BY NAME SELECT 'ops_container' AS table_name, * FROM ops_container
    UNION ALL BY NAME SELECT DISTINCT 'ops_container_event' AS table_name, * FROM ops_container_event
    UNION ALL BY NAME SELECT DISTINCT 'ops_maintenance_block' AS table_name, * FROM ops_maintenance_block
), texts AS (
    UNPIVOT records
    ON vessel_name, vessel_type, flag_country, block_code, container_number, iso_type_code, status, current_block,
        from_position, to_position, operator, reason
    INTO NAME column_name VALUE content
)
SELECT
    table_name, column_name, length_limit, max(length(content))::INT AS longest,
    count(*) FILTER (length(content) > length_limit) AS too_long_rows, count(*) FILTER (content = '') AS empty_rows
FROM limits LEFT JOIN texts USING (table_name, column_name)
GROUP BY ALL
