SELECT container_number, master.status AS master_status, logged.status AS log_status, last_event_id
FROM {{container_current_state}} logged LEFT JOIN ops_container master USING (container_number)
WHERE master_status IS DISTINCT FROM log_status
