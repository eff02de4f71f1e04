WITH entries AS (
    SELECT
        container_number, arg_max((port_key, terminal_key), request_id) AS place, NOT is_stored AS is_new,
        count(*) AS gate_ins
    FROM {{accepted_requests}}
    WHERE endpoint = 'container'
    GROUP BY ALL
)
SELECT * EXCLUDE (place) REPLACE ('on-terminal' AS status, place[1] AS port_key, place[2] AS terminal_key)
FROM {{registered_containers}} JOIN entries USING (container_number)
