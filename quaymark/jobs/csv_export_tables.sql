WITH records(table_name, record_id, fields) AS (
    SELECT 'dim_vessel', vessel_key::BIGINT, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_vessel)
    UNION
    SELECT 'fact_port_calls', port_call_id::BIGINT, [*COLUMNS(*)]
    FROM (SELECT regexp_replace(COLUMNS(*)::VARCHAR, '(:[0-9]{2})\.[0-9]+$', '\1') FROM fact_port_calls)
    UNION
    SELECT 'fact_cargo_movements', cargo_movement_id::BIGINT, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_cargo_movements)
)
SELECT table_name, record_id, array_to_string([
    if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"',
        coalesce(field, '')) FOR field IN fields
], ',') AS csv_record
FROM records
