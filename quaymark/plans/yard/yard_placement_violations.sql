WITH stacked AS {{stacked_containers}}, placed AS (
    SELECT * FROM stacked JOIN ops_yard_block USING (terminal_key, block_code)
), findings(container_number, violation) AS (
    SELECT container_number, 'unknown_block' FROM stacked ANTI JOIN ops_yard_block USING (terminal_key, block_code)
    UNION SELECT container_number, 'inactive_block' FROM placed WHERE NOT is_active
    UNION SELECT container_number, 'outside_grid' FROM placed
    WHERE coalesce(current_row, 0) NOT BETWEEN 1 AND row_count OR coalesce(current_bay, 0) NOT BETWEEN 1 AND bay_count
        OR coalesce(current_tier, 0) NOT BETWEEN 1 AND tier_count
    UNION SELECT container_number, 'reefer_misplaced' FROM placed WHERE is_reefer AND block_type != 'reefer'
    UNION SELECT container_number, 'hazmat_misplaced' FROM placed WHERE is_hazardous AND block_type != 'hazmat'
    UNION SELECT container_number, 'shared_slot' FROM stacked
    WHERE current_row IS NOT NULL AND current_bay IS NOT NULL AND current_tier IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY terminal_key, block_code, current_row, current_bay, current_tier) > 1
    UNION SELECT container_number, 'under_maintenance' FROM stacked
    SEMI JOIN {{active_maintenance}} USING (terminal_key, block_code)
)
SELECT container_number, terminal_key, current_block, violation FROM findings JOIN stacked USING (container_number)
