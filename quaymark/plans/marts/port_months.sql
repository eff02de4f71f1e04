-- Every port with every month of the calendar.
SELECT
    * EXCLUDE (start), year(start)::INT AS year, month(start)::INT AS month,
    monthname(start) AS month_name, quarter(start)::INT AS quarter
FROM (
    SELECT
        port_key, port_name, country_name, continent, port_type,
        unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS start
    FROM dim_port
)
