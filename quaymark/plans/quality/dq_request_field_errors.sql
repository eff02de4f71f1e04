-- Each test gives the field, the kind of problem, and whether it passes, which is null if the field is missing.
WITH tests AS (
    SELECT request_id, unnest(
        [
            ('container_number', 'length', length(container_number) = 11),
            ('operator', 'length', length(operator) BETWEEN 1 AND 100),
            ('endpoint', 'domain', endpoint IN ('container', 'position', 'event'))
        ] || CASE endpoint
            WHEN 'container' THEN [
                ('iso_type_code', 'length', length(iso_type_code) = 4),
                ('size_feet', 'range', size_feet BETWEEN 20 AND 48),
                ('port_key', 'range', port_key > 0),
                ('terminal_key', 'range', terminal_key > 0),
                ('carrier_key', 'range', carrier_key > 0),
                ('cargo_value_usd', 'range', coalesce(cargo_value_usd, 0) >= 0)
            ]
            WHEN 'position' THEN [
                ('to_block', 'length', length(to_block) BETWEEN 1 AND 10),
                ('to_row', 'range', to_row > 0), ('to_bay', 'range', to_bay > 0), ('to_tier', 'range', to_tier > 0)
            ]
            WHEN 'event' THEN [
                ('event_timestamp', 'range', event_timestamp = event_timestamp),
                ('event_type', 'domain', event_type IN (SELECT event_type FROM {{event_statuses}})),
                ('from_position', 'length', coalesce(length(from_position), 0) <= 50),
                ('to_position', 'length', coalesce(length(to_position), 0) <= 50)
            ]
            ELSE []
        END
    ) AS test
    FROM container_requests
)
SELECT DISTINCT request_id, test[1] AS field_name, if(test[3] IS NULL, 'missing', test[2]) AS problem
FROM tests
WHERE test[3] IS NOT TRUE
