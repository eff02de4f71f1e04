WITH blocks AS (
    SELECT
        yard_block_id, terminal_key, block_code, block_type,
        b.row_count::INT AS row_count, b.bay_count::INT AS bay_count, b.tier_count::INT AS tier_count,
        b.row_count::BIGINT * b.bay_count * b.tier_count AS capacity,
        (SELECT count(*) FROM {{stacked_containers}} c
            WHERE (c.terminal_key, c.block_code) = (b.terminal_key, b.block_code))
            AS occupied
    FROM ops_yard_block b
    WHERE is_active
)
SELECT *, round((100 * occupied / nullif(capacity, 0))::DECIMAL(38, 9), 1)::DOUBLE AS occupancy_pct FROM blocks
