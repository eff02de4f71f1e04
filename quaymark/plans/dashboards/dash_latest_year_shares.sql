WITH carriers AS (
    SELECT year, carrier_name, alliance, coalesce(sum(teu_count), 0)::BIGINT AS carrier_teu
    FROM {{carried_cargo}}
    GROUP BY 1, 2, 3
    QUALIFY year = max(year) OVER ()
)
SELECT
    *,
    round((100 * carrier_teu / nullif(sum(carrier_teu) OVER (), 0))::DECIMAL(38, 12), 2)::DOUBLE AS teu_share_pct,
    sum(carrier_teu) OVER (PARTITION BY alliance)::BIGINT AS alliance_teu,
    round((100 * alliance_teu / nullif(sum(carrier_teu) OVER (), 0))::DECIMAL(38, 12), 2)::DOUBLE AS alliance_share_pct
FROM carriers
