WITH positions AS (
    SELECT DISTINCT event_id, unnest(['from', 'to']) AS side, unnest([from_position, to_position]) AS position_text
    FROM ops_container_event
), split AS (
    SELECT
        *, string_split(position_text, ':') AS parts,
        [part::INT FOR part IN parts[2:] IF regexp_full_match(part, '[0-9]{1,5}')] AS numbers,
        len(parts) = 4 AND length(parts[1]) BETWEEN 1 AND 10 AND len(numbers) = 3
            AND list_min(numbers) >= 1 AND list_max(numbers) <= 32767 AS well_formed
    FROM positions
    WHERE position_text IS NOT NULL
)
SELECT
    event_id, side, position_text, well_formed, if(well_formed, parts[1], NULL) AS block_code,
    if(well_formed, numbers[1], NULL) AS slot_row, if(well_formed, numbers[2], NULL) AS slot_bay,
    if(well_formed, numbers[3], NULL) AS slot_tier,
    block_code || ':' || array_to_string(numbers, ':') AS canonical_position
FROM split
