WITH calls AS {{csv_scan_port_calls}}, movements AS {{delivered_movements}}, keys AS (
    UNPIVOT (SELECT * FROM calls UNION ALL BY NAME SELECT * FROM movements)
    ON COLUMNS('_key$')::VARCHAR INTO NAME column_name VALUE key_value
), flaws(delivery_id, severity) AS (
    SELECT delivery_id, 1 FROM calls WHERE malformed
    UNION SELECT delivery_id, 1 FROM movements WHERE malformed
    UNION SELECT delivery_id, 2 FROM (FROM calls EXCEPT FROM calls WHERE COLUMNS(*) IS NOT NULL)
    UNION SELECT delivery_id, 2 FROM (FROM movements EXCEPT FROM movements WHERE COLUMNS(*) IS NOT NULL)
    UNION SELECT delivery_id, 3 FROM calls
    WHERE berth_datetime NOT BETWEEN arrival_datetime AND departure_datetime
        OR least(berth_waiting_hours, at_berth_hours) < 0 OR is_delayed NOT IN (0, 1)
    UNION SELECT delivery_id, 3 FROM movements
    WHERE least(teu_count, weight_tonnes, cargo_value_usd) < 0 OR is_hazardous NOT IN (0, 1)
    UNION SELECT delivery_id, 4 FROM calls SEMI JOIN fact_port_calls USING (port_call_id)
    UNION SELECT delivery_id, 4 FROM calls QUALIFY count(*) OVER (PARTITION BY port_call_id) > 1
    UNION SELECT delivery_id, 4 FROM movements SEMI JOIN fact_cargo_movements USING (cargo_movement_id)
    UNION SELECT delivery_id, 4 FROM movements QUALIFY count(*) OVER (PARTITION BY cargo_movement_id) > 1
    UNION SELECT delivery_id, 5 FROM keys ANTI JOIN {{parent_keys}} USING (column_name, key_value)
    UNION SELECT delivery_id, 5 FROM movements
    ANTI JOIN fact_port_calls USING (port_call_id) ANTI JOIN calls USING (delivery_id, port_call_id)
    UNION SELECT delivery_id, 6 FROM csv_lines
), outcomes AS (
    SELECT
        delivery_id,
        ['malformed', 'null_value', 'failed_check', 'duplicate_key', 'missing_parent', 'committed'][min(severity)]
            AS outcome
    FROM flaws
    GROUP BY delivery_id
)
SELECT
    delivery_id, outcome,
    count(*) FILTER (outcome = 'committed' AND line_no != 1 AND file_stem = 'fact_port_calls') AS calls_loaded,
    count(*) FILTER (outcome = 'committed' AND line_no != 1 AND file_stem = 'fact_cargo_movements') AS movements_loaded
FROM outcomes JOIN csv_lines USING (delivery_id)
GROUP BY ALL
