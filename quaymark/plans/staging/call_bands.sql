-- The turnaround band of each call, with a missing turnaround taken as 0.
SELECT DISTINCT
    port_call_id,
    least(greatest(floor(coalesce(turnaround_hours, 0) / 24), 0), 3)::INT + 1 AS turnaround_band_id,
    ['Fast (<24h)', 'Normal (24-48h)', 'Slow (48-72h)', 'Very Slow (>72h)'][turnaround_band_id] AS turnaround_band
FROM fact_port_calls
