WITH failed AS MATERIALIZED (
    SELECT table_name || ' ' || record_key FROM {{dq_check_violations}}
), ports AS (
    SELECT port_key AS id, port_code AS code, CASE
        WHEN length(country_code) > 2 OR greatest(length(port_code), length(un_locode)) > 10
            OR greatest(length(region), length(continent), length(port_type)) > 50
            OR greatest(length(port_name), length(country_name)) > 100 THEN 'too_long'
    END AS flaw,
    coalesce(flaw, if(id = min(id) OVER (PARTITION BY flaw, code), 'loaded', 'duplicate_code')) AS outcome
    FROM dim_port
), terminals AS (
    SELECT terminal_key AS id, terminal_code AS code, CASE
        WHEN length(terminal_code) > 20 OR length(terminal_type) > 30 OR length(terminal_name) > 100 THEN 'too_long'
        WHEN ports.outcome IS DISTINCT FROM 'loaded' THEN 'missing_parent'
    END AS own_flaw,
    coalesce(
        own_flaw,
        if(terminal_key = min(terminal_key) OVER (PARTITION BY own_flaw, terminal_code), 'loaded', 'duplicate_code')
    ) AS outcome
    FROM dim_terminal LEFT JOIN ports ON ports.id = port_key
), vessels AS (
    SELECT vessel_key AS id, CASE
        WHEN length(vessel_name) > 100 OR greatest(length(vessel_type), length(flag_country)) > 50 THEN 'too_long'
        WHEN member_key IS NULL THEN 'missing_parent'
    END AS flaw,
    coalesce(flaw, if(id = min(id) OVER (PARTITION BY flaw, imo_number), 'loaded', 'duplicate_code')) AS outcome
    FROM dim_vessel LEFT JOIN dim_lookup ON dimension = 'ship_size_class' AND member_key = ship_size_class_key
), loaded_ports AS (
    SELECT id FROM ports WHERE outcome = 'loaded'
), loaded_terminals AS (
    SELECT id FROM terminals WHERE outcome = 'loaded'
), blocks AS (
    SELECT yard_block_id AS id, (terminal_key, block_code) AS code, CASE
        WHEN length(block_code) > 10 THEN 'too_long'
        WHEN 'ops_yard_block ' || yard_block_id IN (FROM failed) THEN 'failed_check'
        WHEN port_key NOT IN (FROM loaded_ports) OR terminal_key NOT IN (FROM loaded_terminals) THEN 'missing_parent'
    END AS flaw
    FROM ops_yard_block
), containers AS (
    SELECT container_number AS id, CASE
        WHEN length(container_number) > 11 OR length(iso_type_code) > 4 OR length(status) > 20
            OR length(current_block) > 10 THEN 'too_long'
        WHEN 'ops_container ' || container_number IN (FROM failed) THEN 'failed_check'
        WHEN port_key NOT IN (FROM loaded_ports) OR terminal_key NOT IN (FROM loaded_terminals)
            OR vessel_key IS NOT NULL AND vessel_key NOT IN (SELECT id FROM vessels WHERE outcome = 'loaded')
            OR carrier_key NOT IN (SELECT member_key FROM dim_lookup WHERE dimension = 'carrier') THEN 'missing_parent'
        ELSE 'loaded'
    END AS outcome
    FROM ops_container
)
SELECT 'dim_port' AS table_name, id::VARCHAR AS record_key, outcome FROM ports
UNION SELECT 'dim_terminal', id::VARCHAR, outcome FROM terminals
UNION SELECT 'dim_vessel', id::VARCHAR, outcome FROM vessels
UNION SELECT
    'ops_yard_block', id::VARCHAR,
    coalesce(flaw, if(id = min(id) OVER (PARTITION BY flaw, code), 'loaded', 'duplicate_code'))
FROM blocks
UNION SELECT 'ops_container', id, outcome FROM containers
UNION SELECT 'ops_container_event', event_id::VARCHAR, CASE
    WHEN length(container_number) > 11 OR greatest(length(from_position), length(to_position)) > 50
        OR length(operator) > 100 THEN 'too_long'
    WHEN 'ops_container_event ' || event_id IN (FROM failed) THEN 'failed_check'
    WHEN container_number NOT IN (SELECT id FROM containers WHERE outcome = 'loaded')
        OR port_call_id IS NOT NULL AND port_call_id NOT IN (SELECT port_call_id FROM fact_port_calls)
        THEN 'missing_parent'
    ELSE 'loaded'
END FROM ops_container_event
UNION SELECT 'ops_maintenance_block', maintenance_id::VARCHAR, CASE
    WHEN block_code IS NULL OR terminal_key IS NULL OR start_time IS NULL OR end_time IS NULL OR reason IS NULL
        OR operator IS NULL THEN 'null_value'
    WHEN length(block_code) > 10 OR length(reason) > 255 OR length(operator) > 100 THEN 'too_long'
    WHEN 'ops_maintenance_block ' || maintenance_id IN (FROM failed) THEN 'failed_check'
    WHEN terminal_key NOT IN (FROM loaded_terminals) THEN 'missing_parent'
    ELSE 'loaded'
END FROM ops_maintenance_block
