-- Each request once, with its number in upper case and the result of each kind of test.
SELECT DISTINCT
    * REPLACE (upper(container_number) AS container_number),
    coalesce(length(container_number) = 11, false) AS number_fits,
    coalesce(length(operator) BETWEEN 1 AND 100 AND CASE endpoint
        WHEN 'container' THEN length(iso_type_code) = 4 AND size_feet IN (20, 40, 45, 48)
            AND port_key IS NOT NULL AND terminal_key IS NOT NULL AND carrier_key IS NOT NULL
            AND coalesce(cargo_value_usd, 0) >= 0
        WHEN 'position' THEN length(to_block) BETWEEN 1 AND 10
            AND to_row BETWEEN 1 AND 32767 AND to_bay BETWEEN 1 AND 32767 AND to_tier BETWEEN 1 AND 32767
        WHEN 'event' THEN event_type IN (SELECT event_type FROM {{event_statuses}}) AND event_timestamp IS NOT NULL
            AND greatest(length(from_position), length(to_position), 0) <= 50
    END, false) AS fields_fit,
    if(
        endpoint = 'container',
        port_key IN (SELECT port_key FROM dim_port) AND terminal_key IN (SELECT terminal_key FROM dim_terminal)
            AND carrier_key IN (SELECT member_key FROM dim_lookup WHERE dimension = 'carrier'),
        port_call_id IS NULL OR port_call_id IN (SELECT port_call_id FROM fact_port_calls)
    ) AS keys_known,
    coalesce(upper(container_number) IN (SELECT container_number FROM ops_container), false) AS is_stored
FROM container_requests
