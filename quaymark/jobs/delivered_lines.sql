-- Each data line of a fact file with its fields by column name, which are null if the line is malformed.
WITH split AS (
    SELECT *, string_split(line_text, ',') AS parts FROM csv_lines
    WHERE file_stem IN ('fact_port_calls', 'fact_cargo_movements')
), cells AS (
    SELECT
        delivery_id, file_stem, line.line_no, lower(trim(unnest(header.parts), ' ')) AS name,
        regexp_replace(unnest(line.parts), '^"(.*)"$', '\1') AS content
    FROM split line LEFT JOIN (SELECT * FROM split WHERE line_no = 1) header USING (delivery_id, file_stem)
    WHERE line.line_no != 1
), tested AS (
    SELECT cells.*, coalesce(data_type IS NOT NULL AND (content = '' OR CASE
        WHEN data_type = 'TIMESTAMP'
            THEN strftime(try_strptime(content, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = content
        WHEN data_type LIKE 'DECIMAL%' THEN regexp_full_match(content, '-?[0-9]+(\.[0-9]+)?')
            AND abs(try_cast(content AS DECIMAL(38, 2))) < 10 ** (numeric_precision - 2)
        ELSE regexp_full_match(content, '-?[0-9]+') AND CASE data_type
            WHEN 'SMALLINT' THEN try_cast(content AS SMALLINT)
            WHEN 'INTEGER' THEN try_cast(content AS INTEGER)
            ELSE try_cast(content AS BIGINT)
        END IS NOT NULL
    END), false) AS fits
    FROM cells LEFT JOIN information_schema.columns ON table_name = file_stem AND column_name = name
)
SELECT
    delivery_id, file_stem, line_no, NOT (bool_and(fits) AND count(DISTINCT name) = count(*)) AS malformed,
    map_from_entries(if(malformed, NULL, list((name, content)))) AS field
FROM tested
GROUP BY 1, 2, 3
