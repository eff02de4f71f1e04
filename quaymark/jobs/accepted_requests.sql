-- The requests that are carried out when all are served in order, with the type of event that each logs.
SELECT *, CASE endpoint WHEN 'container' THEN 'gate-in' WHEN 'position' THEN 'shift' ELSE event_type END AS logged_type
FROM {{checked_requests}}
WHERE number_fits AND fields_fit AND keys_known
QUALIFY is_stored OR bool_or(endpoint = 'container') OVER (PARTITION BY container_number ORDER BY request_id)
