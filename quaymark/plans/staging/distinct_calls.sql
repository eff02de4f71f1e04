-- Each call once, with the quarter of its booking month.
SELECT DISTINCT
    * REPLACE (is_delayed::INT AS is_delayed, year::INT AS year, month::INT AS month),
    if(month BETWEEN 1 AND 12, ceil(month / 3)::INT, NULL) AS quarter
FROM fact_port_calls
