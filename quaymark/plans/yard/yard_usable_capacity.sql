WITH blocks AS (
    SELECT *, EXISTS (
        FROM {{active_maintenance}} m WHERE m.terminal_key = b.terminal_key AND m.block_code = b.block_code
    ) AS is_closed
    FROM {{yard_block_occupancy}} b
)
SELECT
    terminal_key, block_type, count(*) AS block_count, count(*) FILTER (is_closed) AS closed_blocks,
    sum(b.capacity)::BIGINT AS capacity, sum(b.occupied)::BIGINT AS occupied,
    coalesce(sum(b.capacity) FILTER (is_closed), 0)::BIGINT AS closed_slots,
    coalesce(sum(b.capacity - b.occupied) FILTER (NOT is_closed AND b.capacity > b.occupied), 0)::BIGINT AS free_slots
FROM blocks b
GROUP BY 1, 2
