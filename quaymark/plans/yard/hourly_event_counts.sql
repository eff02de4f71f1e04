SELECT
    to_timestamp(floor(epoch(event_timestamp) / 3600) * 3600) AS window_start, event_type, count(*) AS event_count,
    count(*) FILTER (created_at > event_timestamp + INTERVAL 2 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM ops_container_event)
GROUP BY ALL
