SELECT DISTINCT * FROM ops_maintenance_block
WHERE is_active AND TIMESTAMPTZ '2024-12-01 00:00:00+00' BETWEEN start_time AND end_time
