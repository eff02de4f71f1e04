SELECT
    port_call_id, c.port_call_id IS NOT NULL AS call_known,
    count(*) FILTER (event_type = 'discharge') AS discharge_count, count(*) FILTER (event_type = 'load') AS load_count,
    count(DISTINCT container_number) AS container_count, crane_moves_total,
    crane_moves_total - count(*) AS unlogged_moves,
    CASE WHEN berth_datetime IS NOT NULL AND departure_datetime IS NOT NULL THEN
        count(*) FILTER (
            epoch_us(event_timestamp) NOT BETWEEN epoch_us(berth_datetime) AND epoch_us(departure_datetime)
        )
    END AS lifts_outside_stay
FROM (SELECT DISTINCT * FROM ops_container_event) LEFT JOIN {{distinct_calls}} c USING (port_call_id)
WHERE event_type IN ('discharge', 'load') AND port_call_id IS NOT NULL
GROUP BY 1, 2, crane_moves_total, berth_datetime, departure_datetime
