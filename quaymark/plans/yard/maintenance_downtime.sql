-- A closure opens at a start that no earlier reservation reaches, and takes in everything up to the next such start.
WITH windows AS (
    SELECT DISTINCT * FROM ops_maintenance_block WHERE is_active AND end_time > start_time
), openings AS (
    SELECT DISTINCT terminal_key, block_code, start_time
    FROM windows w
    WHERE NOT EXISTS (
        SELECT 1 FROM windows other
        WHERE other.terminal_key = w.terminal_key AND other.block_code = w.block_code
            AND other.start_time < w.start_time AND other.end_time >= w.start_time
    )
)
SELECT
    terminal_key, block_code, openings.start_time AS closed_from, max(end_time) AS closed_until,
    (epoch_us(closed_until) - epoch_us(closed_from)) / 3600e6 AS closed_hours, count(*) AS reservation_count
FROM windows ASOF JOIN openings USING (terminal_key, block_code, start_time)
GROUP BY 1, 2, 3
