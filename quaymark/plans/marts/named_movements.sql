-- The movements whose port, route, direction and cargo type are known, with their names.
SELECT
    m.*, port_name, country_name, route.member_name AS route_name, route.trade_lane,
    direction.member_name AS direction_name, kind.member_name AS cargo_type_name, kind.cargo_category
FROM {{dated_movements}} m
JOIN dim_port USING (port_key)
JOIN dim_lookup route ON route.dimension = 'route' AND route.member_key = route_key
JOIN dim_lookup direction ON direction.dimension = 'direction' AND direction.member_key = direction_key
JOIN dim_lookup kind ON kind.dimension = 'cargo_type' AND kind.member_key = cargo_type_key
