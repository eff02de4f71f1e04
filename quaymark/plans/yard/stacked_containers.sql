-- The containers that stand in a block.
SELECT *, current_block AS block_code FROM ops_container WHERE current_block IS NOT NULL
    AND status NOT IN ('departed', 'loaded')
