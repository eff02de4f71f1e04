WITH RECURSIVE calls AS (
    SELECT DISTINCT * FROM fact_port_calls WHERE arrival_datetime <= berth_datetime
        AND berth_datetime < departure_datetime
), departures AS (
    SELECT terminal_key, departure_datetime AS departed, min(port_call_id) AS leaver FROM calls GROUP BY ALL
), waits AS MATERIALIZED (
    SELECT port_call_id, calls.terminal_key, if(departed > arrival_datetime, leaver, NULL) AS waited_for_id
    FROM calls ASOF LEFT JOIN departures ON calls.terminal_key = departures.terminal_key AND berth_datetime >= departed
), chains AS (
    SELECT *, port_call_id AS root_call_id, 0::BIGINT AS chain_depth FROM waits WHERE waited_for_id IS NULL
    UNION ALL
    SELECT waits.*, root_call_id, chain_depth + 1 FROM waits JOIN chains ON waits.waited_for_id = chains.port_call_id
)
SELECT * FROM chains
