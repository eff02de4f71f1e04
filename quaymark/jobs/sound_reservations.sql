-- The reservations that the intake accepts, each once.
SELECT DISTINCT *
FROM ops_maintenance_block
WHERE maintenance_id IN (SELECT maintenance_id FROM {{maintenance_intake}} WHERE outcome = 'accepted')
