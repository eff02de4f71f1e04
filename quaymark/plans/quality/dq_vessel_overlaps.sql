WITH stays AS (
    SELECT DISTINCT * FROM fact_port_calls WHERE vessel_key IS NOT NULL AND departure_datetime > arrival_datetime
), followed AS (
    SELECT *, max({'departed': departure_datetime, 'id': port_call_id}) OVER earlier_calls AS earlier
    FROM stays
    WINDOW earlier_calls AS (
        PARTITION BY vessel_key ORDER BY arrival_datetime, port_call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    port_call_id, vessel_key, earlier.id AS earlier_call_id,
    arrival_datetime AS overlap_from, least(departure_datetime, earlier.departed) AS overlap_until, false AS is_pooled
FROM followed
WHERE earlier.departed > arrival_datetime
