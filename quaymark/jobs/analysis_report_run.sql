WITH answers(question, row_count, total) AS (
    SELECT 'annual_throughput_comparison', count(*), sum(total_teu) FROM {{annual_throughput_comparison}}
    UNION ALL SELECT 'terminal_efficiency_ranking', count(*), sum(total_calls) FROM {{terminal_efficiency_ranking}}
    UNION ALL SELECT 'dwell_by_size_and_alliance', count(*), sum(group_count) FROM {{dwell_by_size_and_alliance}}
    UNION ALL SELECT 'top_congested_routes', count(*), sum(total_movements) FROM {{top_congested_routes}}
    UNION ALL SELECT 'seasonality_index', count(*), sum(total_teu) FROM {{seasonality_index}}
    UNION ALL SELECT 'carrier_share_for_year', count(*), sum(carrier_teu) FROM {{carrier_share_for_year}}
    UNION ALL SELECT 'trade_balance', count(*), sum(annual_import_teu) FROM {{trade_balance}}
)
SELECT question, row_count, coalesce(total, 0)::BIGINT AS control_total FROM answers
