SELECT * EXCLUDE (year, carrier_weight_tonnes) FROM {{mart_carrier_market_share}} WHERE year = 2024
