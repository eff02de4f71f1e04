-- Each reservation's changes are tried one by one.
WITH RECURSIVE changes AS (
    SELECT *, row_number() OVER (PARTITION BY maintenance_id ORDER BY change_id) AS turn
    FROM (SELECT DISTINCT * FROM maintenance_changes)
), states(maintenance_id, turn, active, ends, applied, last_change_id) AS (
    SELECT maintenance_id, 0::BIGINT, is_active, end_time, 0::BIGINT, NULL::BIGINT FROM {{sound_reservations}}
    UNION ALL
    SELECT
        maintenance_id, turn, active AND NOT cancels, if(extends, new_end_time, ends),
        applied + (cancels OR extends)::INT, if(cancels OR extends, change_id, last_change_id)
    FROM (
        SELECT
            c.*, active, ends, applied, last_change_id, (active AND change_type = 'cancel') IS TRUE AS cancels,
            (active AND change_type = 'extend' AND new_end_time > ends) IS TRUE AS extends
        FROM states s JOIN changes c ON c.maintenance_id = s.maintenance_id AND c.turn = s.turn + 1
    )
)
SELECT
    r.* REPLACE (ends AS end_time, active AS is_active), r.end_time AS original_end_time,
    applied AS changes_applied, turn - applied AS changes_refused, last_change_id
FROM {{sound_reservations}} r JOIN states USING (maintenance_id)
QUALIFY turn = max(turn) OVER (PARTITION BY maintenance_id)
