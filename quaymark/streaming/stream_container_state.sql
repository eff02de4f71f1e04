SELECT
    container_number, status, c.port_key, c.terminal_key, current_block, current_row, current_bay, current_tier,
    count(*) AS requests_applied, max(request_id) AS last_request_id
FROM {{container_state_replay}} c JOIN {{accepted_requests}} USING (container_number)
GROUP BY ALL
