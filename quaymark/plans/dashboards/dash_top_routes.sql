SELECT
    port_name, year,
    row_number() OVER (PARTITION BY port_name, year ORDER BY total_teu DESC, route_name)::INT AS route_rank,
    route_name, total_teu
FROM (
    SELECT port_name, year, route_name, coalesce(sum(teu_count), 0)::BIGINT AS total_teu
    FROM {{named_movements}}
    GROUP BY route_name, CUBE (port_name, year)
)
QUALIFY route_rank <= 10
