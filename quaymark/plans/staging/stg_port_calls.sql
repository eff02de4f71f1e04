WITH calls AS (
    SELECT * EXCLUDE (quarter) REPLACE (
        coalesce(berth_waiting_hours, 0.00) AS berth_waiting_hours, coalesce(at_berth_hours, 0.00) AS at_berth_hours,
        coalesce(turnaround_hours, 0.00) AS turnaround_hours, coalesce(crane_moves_total, 0) AS crane_moves_total,
        coalesce(is_delayed, 0) AS is_delayed, coalesce(delay_hours, 0.00) AS delay_hours
    )
    FROM {{distinct_calls}}
)
SELECT
    calls.*, turnaround_band_id, turnaround_band,
    round((crane_moves_total / if(at_berth_hours > 0, at_berth_hours, NULL))::DECIMAL(38, 9), 2)::DOUBLE
        AS crane_moves_per_hour,
    CASE
        WHEN berth_waiting_hours > 24 THEN 'Long (>24h)'
        WHEN berth_waiting_hours > 6 THEN 'Medium (6-24h)'
        WHEN berth_waiting_hours != 0 THEN 'Short (<6h)'
        ELSE 'No Wait'
    END AS waiting_band,
    is_weekend, is_public_holiday, season_name, region AS port_region
FROM calls
JOIN {{call_bands}} USING (port_call_id)
JOIN {{calendar_build}} USING (date_key)
JOIN dim_port USING (port_key)
