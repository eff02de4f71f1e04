SELECT carrier_name, ship_size_class, sum(total_calls)::BIGINT AS total_calls, sum(total_teu)::BIGINT AS total_teu
FROM {{mart_vessel_performance}}
GROUP BY ALL
