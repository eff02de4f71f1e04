-- Each call's updates are tried one by one. Hours are worked out in whole hundredths.
WITH RECURSIVE updates AS (
    SELECT *, row_number() OVER (PARTITION BY port_call_id ORDER BY update_id) AS turn
    FROM (SELECT DISTINCT * FROM port_call_updates)
), states(port_call_id, turn, arrival, call, applied) AS (
    SELECT DISTINCT port_call_id, 0::BIGINT, arrival_datetime, {
        'berth': berth_datetime, 'departure': departure_datetime, 'delay': delay_hours, 'moves': crane_moves_total,
        'flag': is_delayed,
        'hours': [(hours * 100)::BIGINT FOR hours IN [berth_waiting_hours, at_berth_hours, turnaround_hours]]
    }, 0::BIGINT
    FROM fact_port_calls
    UNION ALL
    SELECT
        port_call_id, turn, arrival,
        if(is_refused, call, {
            'berth': berth, 'departure': departure, 'delay': delay, 'moves': moves, 'flag': flag,
            'hours': if(retimes, hours, call.hours)
        }),
        applied + (NOT is_refused)::INT
    FROM (
        SELECT
            s.port_call_id, u.turn, arrival, call, applied,
            coalesce(berth_datetime, call.berth) AS berth, coalesce(departure_datetime, call.departure) AS departure,
            coalesce(delay_hours, call.delay) AS delay, coalesce(crane_moves_total, call.moves) AS moves,
            coalesce(is_delayed, call.flag) AS flag,
            berth_datetime IS NOT NULL OR departure_datetime IS NOT NULL OR delay_hours IS NOT NULL AS retimes,
            [sign(micros) * ((abs(micros) + 18000000) // 36000000) FOR micros IN [
                epoch_us(berth) - epoch_us(arrival),
                epoch_us(departure) - epoch_us(berth) - (coalesce(delay, 0) * 3600000000)::BIGINT,
                epoch_us(departure) - epoch_us(arrival)
            ]] AS hours,
            (is_delayed NOT IN (0, 1) OR retimes AND (
                berth < arrival OR departure < berth OR hours[2] < 0 OR list_max([abs(own) FOR own IN hours]) > 99999999
            )) IS TRUE AS is_refused
        FROM states s JOIN updates u ON u.port_call_id = s.port_call_id AND u.turn = s.turn + 1
    )
), final AS (
    SELECT * FROM states QUALIFY turn = max(turn) OVER (PARTITION BY port_call_id)
), months AS (
    SELECT
        *, count(*) FILTER (call.flag = 1) OVER port_month AS delayed, sum(call.moves) OVER port_month AS moves,
        sum(call.hours[3]) OVER port_month AS hundredths, nullif(count(call.hours[3]) OVER port_month, 0) AS timed
    FROM final JOIN (SELECT DISTINCT port_call_id, port_key, year, month FROM fact_port_calls) USING (port_call_id)
    WINDOW port_month AS (PARTITION BY port_key, year, month)
)
SELECT
    port_call_id, port_key, year::INT AS year, month::INT AS month,
    arrival AS arrival_datetime, call.berth AS berth_datetime, call.departure AS departure_datetime,
    (call.hours[1] * 0.01)::DECIMAL(8, 2) AS berth_waiting_hours,
    (call.hours[2] * 0.01)::DECIMAL(8, 2) AS at_berth_hours,
    (call.hours[3] * 0.01)::DECIMAL(8, 2) AS turnaround_hours, call.moves AS crane_moves_total,
    call.flag::INT AS is_delayed, call.delay AS delay_hours,
    applied AS updates_applied, turn - applied AS updates_refused,
    delayed AS month_delayed_calls, coalesce(moves, 0)::BIGINT AS month_crane_moves,
    coalesce(sign(hundredths) * ((2 * abs(hundredths) + timed) // (2 * timed)) / 100, 0) AS month_avg_turnaround_hours
FROM months
