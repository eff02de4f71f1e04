WITH months AS (
    SELECT *, opens + INTERVAL 1 MONTH AS closes
    FROM (
        SELECT terminal_key, berths, unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01',
            INTERVAL 1 MONTH)) AS opens
        FROM dim_terminal
    )
), stays AS (
    SELECT terminal_key, opens, greatest(berth_datetime, opens) AS since, least(departure_datetime, closes) AS till
    FROM months JOIN {{distinct_calls}} USING (terminal_key)
    WHERE berth_datetime < departure_datetime AND berth_datetime < closes AND departure_datetime > opens
), levels AS (
    SELECT terminal_key, opens, sum(step) OVER (PARTITION BY terminal_key, opens ORDER BY moment) AS ships
    FROM (SELECT terminal_key, opens, unnest([since, till]) AS moment, unnest([1, -1]) AS step FROM stays)
)
SELECT
    terminal_key, year(opens)::INT AS year, month(opens)::INT AS month,
    coalesce(micros, 0) / 3600e6 AS occupied_hours,
    100 * occupied_hours / (if(berths > 0, berths, NULL) * date_diff('hour', opens, closes)) AS utilisation_pct,
    coalesce(peak, 0)::BIGINT AS peak_vessels
FROM months
LEFT JOIN (SELECT terminal_key, opens, sum(epoch_us(till) - epoch_us(since)) AS micros FROM stays GROUP BY ALL)
    USING (terminal_key, opens)
LEFT JOIN (SELECT terminal_key, opens, max(ships) AS peak FROM levels GROUP BY ALL) USING (terminal_key, opens)
