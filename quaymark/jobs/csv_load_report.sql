WITH files AS (
    SELECT DISTINCT delivery_id, unnest(['fact_port_calls', 'fact_cargo_movements']) AS file_stem FROM csv_lines
), expected AS (
    SELECT table_name AS file_stem, list(column_name) AS wanted FROM information_schema.columns GROUP BY ALL
), found AS (
    SELECT
        delivery_id, file_stem, count(line_no) > 0 AS is_present, count(*) FILTER (line_no != 1) AS data_lines,
        [trim(name, ' ') FOR name IN string_split(lower(max(line_text) FILTER (line_no = 1)), ',')] AS header
    FROM files LEFT JOIN csv_lines USING (delivery_id, file_stem)
    GROUP BY 1, 2
)
SELECT
    delivery_id, file_stem, is_present, data_lines,
    sum(data_lines) OVER (PARTITION BY delivery_id)::BIGINT AS delivery_lines,
    if(header IS NULL, NULL, coalesce(array_to_string(list_sort([c FOR c IN wanted IF c NOT IN header]), ','), ''))
        AS missing_columns,
    if(header IS NULL, NULL, coalesce(
        array_to_string(list_sort([c FOR c IN list_distinct(header) IF c != '' AND c NOT IN wanted]), ','), ''
    )) AS unknown_columns
FROM found JOIN expected USING (file_stem)
