WITH cargo AS {{carried_cargo}}, largest AS (
    SELECT carrier_name FROM cargo GROUP BY 1 ORDER BY coalesce(sum(teu_count), 0) DESC, carrier_name LIMIT 5
), shares AS (
    SELECT
        wanted.carrier_name, year,
        coalesce(sum(teu_count) FILTER (cargo.carrier_name = wanted.carrier_name), 0)::BIGINT AS carrier_teu,
        round((100 * carrier_teu / nullif(sum(teu_count), 0))::DECIMAL(38, 12), 2) AS share
    FROM (SELECT carrier_name, unnest([2022, 2023, 2024]) AS year FROM largest) wanted LEFT JOIN cargo USING (year)
    GROUP BY 1, 2
)
SELECT
    carrier_name, year, carrier_teu, share::DOUBLE AS teu_share_pct,
    (share - lag(share) OVER (PARTITION BY carrier_name ORDER BY year))::DOUBLE AS share_change_points
FROM shares
