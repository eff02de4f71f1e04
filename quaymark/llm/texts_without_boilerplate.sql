WITH split AS (
    SELECT doc_id, source, string_split(nullif(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
), spread AS (
    SELECT trimmed, trimmed != '' AND count(DISTINCT [source]) >= 10 AS removed FROM lines GROUP BY trimmed
)
SELECT
    doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text,
    count(line) AS n_lines, count(*) FILTER (removed) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN spread USING (trimmed)
GROUP BY doc_id
