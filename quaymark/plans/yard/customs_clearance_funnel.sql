WITH ahead AS (
    SELECT
        *,
        min((event_timestamp, event_id, event_type))
            FILTER (event_type IN ('discharge', 'gate-in', 'load', 'gate-out')) OVER later AS ending,
        min((event_timestamp, event_id, event_type)) FILTER (event_type = 'release') OVER later AS next_release
    FROM (SELECT DISTINCT * FROM ops_container_event)
    WINDOW later AS (
        PARTITION BY container_number ORDER BY event_timestamp, event_id
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
), stays AS (
    SELECT
        terminal_key, event_timestamp AS discharged_at, ending[1] AS ended_at, ending[3] AS ended_by,
        if(ended_by IS NULL OR next_release < ending, next_release[1], NULL) AS released_at
    FROM ahead LEFT JOIN ops_container USING (container_number)
    WHERE event_type = 'discharge'
)
SELECT
    terminal_key, date_trunc('month', discharged_at AT TIME ZONE 'UTC')::DATE AS month_start,
    count(*) AS discharged, count(released_at) AS released, count(*) FILTER (ended_by = 'gate-out') AS collected,
    count(*) FILTER (ended_by = 'gate-out' AND released_at IS NULL) AS collected_unreleased,
    count(*) FILTER (ended_by IS NULL AND released_at IS NULL) AS awaiting_release,
    count(released_at) FILTER (ended_by IS NULL) AS awaiting_collection,
    avg(epoch_us(released_at) - epoch_us(discharged_at)) / 3600e6 AS avg_hours_to_release,
    avg(epoch_us(ended_at) - epoch_us(released_at)) FILTER (ended_by = 'gate-out') / 3600e6 AS avg_hours_to_collect
FROM stays
GROUP BY ALL
