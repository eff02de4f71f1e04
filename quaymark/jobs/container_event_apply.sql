SELECT
    container_number, master.status AS previous_status, arg_max(statuses.status, request_id) AS status,
    max(request_id) AS last_request_id, count(*) AS events_applied
FROM {{stream_event_intake}}
JOIN {{event_statuses}} statuses USING (event_type)
JOIN ops_container master USING (container_number)
WHERE outcome = 'accepted'
GROUP BY 1, 2
