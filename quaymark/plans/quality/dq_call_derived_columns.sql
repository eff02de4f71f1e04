WITH compared AS (
    SELECT
        port_call_id,
        unnest(['date_key', 'year', 'month', 'berth_waiting_hours', 'turnaround_hours',
            'at_berth_hours']) AS column_name,
        unnest([date_key, year, month, berth_waiting_hours, turnaround_hours, at_berth_hours]) AS found,
        round(unnest([
            strftime(arrival_datetime, '%Y%m%d')::INT, year(arrival_datetime), month(arrival_datetime),
            epoch(berth_datetime - arrival_datetime) / 3600, epoch(departure_datetime - arrival_datetime) / 3600,
            epoch(departure_datetime - berth_datetime) / 3600 - delay_hours
        ])::DECIMAL(38, 10), 2) AS expected
    FROM {{distinct_calls}}
)
SELECT port_call_id, column_name, found::DOUBLE AS stored_value, expected::DOUBLE AS expected_value
FROM compared
WHERE abs(found - expected) > 0.02
