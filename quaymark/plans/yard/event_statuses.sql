-- The status that each type of lifecycle event gives.
SELECT *
FROM (
    VALUES
        ('gate-in', 'on-terminal'), ('discharge', 'at-quay'), ('load', 'loaded'), ('shift', 'in-yard'),
        ('gate-out', 'departed'), ('maintenance-block', 'in-yard'), ('release', 'on-terminal')
) statuses(event_type, status)
