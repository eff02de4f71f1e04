WITH log AS (
    SELECT *, TIMESTAMPTZ '2024-10-01 00:00:00+00' AS moment FROM ops_container_event
    JOIN {{event_statuses}} USING (event_type)
), recorded AS (
    SELECT DISTINCT ON (container_number) container_number, event_id AS recorded_event_id, status AS recorded_status
    FROM log WHERE created_at <= moment ORDER BY container_number, event_id DESC
), actual AS (
    SELECT DISTINCT ON (container_number) container_number, event_id AS actual_event_id, status AS actual_status
    FROM log WHERE event_timestamp <= moment ORDER BY container_number, event_timestamp DESC, event_id DESC
)
SELECT * FROM recorded FULL JOIN actual USING (container_number)
