SELECT *, row_number() OVER (PARTITION BY container_number ORDER BY event_timestamp DESC,
    event_id DESC)::INT AS recency_rank
FROM (SELECT DISTINCT * FROM ops_container_event)
QUALIFY recency_rank <= 50
