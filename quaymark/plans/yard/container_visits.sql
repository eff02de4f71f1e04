WITH log AS (
    SELECT DISTINCT *, event_type IN ('gate-out', 'load') AS is_exit FROM ops_container_event
), numbered AS (
    SELECT *, (1 + sum(is_exit::INT) OVER history - is_exit::INT)::BIGINT AS visit_number
    FROM log
    WINDOW history AS (PARTITION BY container_number ORDER BY event_timestamp, event_id ROWS UNBOUNDED PRECEDING)
)
SELECT
    container_number, visit_number,
    arg_min(event_type, (event_timestamp, event_id)) AS entry_type, min(event_timestamp) AS started_at,
    any_value(event_type) FILTER (is_exit) AS exit_type, any_value(event_timestamp) FILTER (is_exit) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 3600e6 AS dwell_hours,
    count(*) AS event_count, count(*) FILTER (event_type = 'shift') AS shift_count
FROM numbered
GROUP BY 1, 2
