WITH carriers AS (
    SELECT
        port_name, carrier_name, alliance, year, sum(teu_count)::BIGINT AS carrier_teu,
        sum(weight_tonnes)::DECIMAL(22, 2) AS carrier_weight_tonnes, count(DISTINCT port_call_id) AS carrier_calls
    FROM {{carried_cargo}}
    GROUP BY ALL
)
SELECT
    *,
    round((100 * carrier_teu / nullif(sum(carrier_teu) OVER market, 0))::DECIMAL(38, 12), 2)::DOUBLE AS teu_share_pct,
    round((100 * carrier_calls / sum(carrier_calls) OVER market)::DECIMAL(38, 12), 2)::DOUBLE AS call_share_pct
FROM carriers
WINDOW market AS (PARTITION BY port_name, year)
