SELECT
    request_id, container_number, event_type, event_timestamp,
    CASE
        WHEN NOT (number_fits AND fields_fit) THEN 'invalid'
        WHEN NOT is_stored THEN 'unknown_container'
        WHEN NOT keys_known THEN 'unknown_call'
        ELSE 'accepted'
    END AS outcome
FROM {{checked_requests}}
WHERE endpoint = 'event'
