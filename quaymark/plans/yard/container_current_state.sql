SELECT DISTINCT ON (container_number) container_number, status, event_id AS last_event_id
FROM ops_container_event JOIN {{event_statuses}} USING (event_type)
ORDER BY container_number, event_id DESC
