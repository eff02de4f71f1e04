-- The complete positions in the master, as text.
SELECT
    container_number,
    current_block || ':' || current_row || ':' || current_bay || ':' || current_tier AS stored_position
FROM ops_container
WHERE current_block != ''
