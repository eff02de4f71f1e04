WITH RECURSIVE handovers AS (
    SELECT port_call_id AS giver, lead(port_call_id) OVER history AS taker
    FROM (SELECT DISTINCT * FROM ops_container_event WHERE event_type IN ('discharge', 'load', 'gate-in', 'gate-out'))
    WINDOW history AS (PARTITION BY container_number ORDER BY event_timestamp, event_id)
    QUALIFY event_type = 'discharge' AND lead(event_type) OVER history = 'load' AND giver != taker
), links(port_call_id, partner) AS (
    SELECT giver, taker FROM handovers UNION SELECT taker, giver FROM handovers
), labels(port_call_id, group_id) USING KEY (port_call_id) AS (
    SELECT DISTINCT port_call_id, port_call_id FROM links
    UNION ALL
    SELECT partner, min(labels.group_id)
    FROM labels JOIN links USING (port_call_id) JOIN recurring.labels known ON known.port_call_id = partner
    WHERE labels.group_id < known.group_id
    GROUP BY partner
)
SELECT port_call_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, count(*) AS partner_calls
FROM labels JOIN links USING (port_call_id)
GROUP BY port_call_id, group_id
