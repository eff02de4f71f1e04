WITH calls AS (
    SELECT dwell.*, full_date
    FROM {{mart_vessel_dwell_analysis}} dwell
    JOIN {{distinct_calls}} USING (port_call_id)
    JOIN {{calendar_build}} USING (date_key)
)
SELECT
    port_call_id, row_number() OVER (ORDER BY turnaround_hours DESC, port_call_id)::INT AS slow_rank,
    port_name, terminal_name, vessel_name, carrier_name, arrival_datetime, berth_waiting_hours, turnaround_hours
FROM calls
WHERE turnaround_hours IS NOT NULL AND full_date >= (SELECT max(full_date) - INTERVAL 12 MONTH FROM calls)
QUALIFY slow_rank <= 100
