-- The result when no move is delivered after a later one of the same container.
WITH added AS MATERIALIZED (FROM {{container_log_append}}), entries AS (
    SELECT container_number, count(*) AS log_entries
    FROM (
        SELECT DISTINCT container_number, event_id FROM ops_container_event
        UNION ALL SELECT container_number, 0 FROM added
    )
    GROUP BY 1
)
SELECT
    added.*, status AS master_status, terminal_key AS master_terminal_key, current_block AS master_block,
    current_row AS master_row, current_bay AS master_bay, current_tier AS master_tier, log_entries
FROM added JOIN {{container_state_replay}} USING (container_number) JOIN entries USING (container_number)
