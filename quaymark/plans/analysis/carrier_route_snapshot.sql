WITH dated AS (
    SELECT c.*, max(full_date) OVER () AS last_day, (last_day - full_date) // 90 AS stretch
    FROM {{distinct_calls}} c JOIN {{calendar_build}} USING (date_key)
), stretches AS (
    SELECT
        carrier_key, route_key, last_day, stretch, count(*) AS calls,
        round((100 * count(*) FILTER (is_delayed = 1) / calls)::DECIMAL(38, 9), 1)::DOUBLE AS delay_rate_pct,
        round(avg(berth_waiting_hours)::DECIMAL(38, 9), 2)::DOUBLE AS waiting_hours,
        round(avg(turnaround_hours)::DECIMAL(38, 9), 2)::DOUBLE AS turnaround
    FROM dated
    GROUP BY 1, 2, 3, 4
)
SELECT
    carrier_key, route_key, carrier.member_name AS carrier_name, route.member_name AS route_name, last_day,
    coalesce(recent.calls, 0) AS recent_calls, recent.delay_rate_pct AS recent_delay_rate_pct,
    recent.waiting_hours AS recent_waiting_hours, recent.turnaround AS recent_turnaround_hours,
    coalesce(earlier.calls, 0) AS earlier_calls, earlier.delay_rate_pct AS earlier_delay_rate_pct,
    earlier.waiting_hours AS earlier_waiting_hours, earlier.turnaround AS earlier_turnaround_hours
FROM (FROM stretches WHERE stretch = 0) recent
FULL JOIN (FROM stretches WHERE stretch = 1) earlier USING (carrier_key, route_key, last_day)
JOIN dim_lookup carrier ON carrier.dimension = 'carrier' AND carrier.member_key = carrier_key
JOIN dim_lookup route ON route.dimension = 'route' AND route.member_key = route_key
