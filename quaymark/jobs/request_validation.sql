SELECT
    request_id, endpoint, container_number,
    if(number_fits AND fields_fit, if(keys_known, 'valid', 'bad_reference'), 'invalid') AS verdict
FROM {{checked_requests}}
