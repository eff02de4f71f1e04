SELECT 'duplicate_keys' AS audit, count(*) AS finding_count FROM {{dq_duplicate_keys}}
UNION ALL SELECT 'orphan_rows', sum(orphan_rows)::BIGINT FROM {{dq_orphan_keys}}
UNION ALL SELECT 'check_violations', count(*) FROM {{dq_check_violations}}
UNION ALL SELECT 'null_counts', sum(null_count)::BIGINT FROM {{dq_null_counts}}
UNION ALL SELECT 'text_lengths', sum(too_long_rows + empty_rows)::BIGINT FROM {{dq_text_lengths}}
UNION ALL SELECT 'request_field_errors', count(*) FROM {{dq_request_field_errors}}
UNION ALL SELECT 'implausible_cargo', count(*) FROM {{dq_cargo_plausibility}}
UNION ALL SELECT 'cargo_call_mismatches', count(*) FROM {{dq_cargo_call_mismatch}}
UNION ALL SELECT 'contradicted_call_columns', count(*) FROM {{dq_call_derived_columns}}
UNION ALL SELECT 'dimension_mismatches', count(*) FROM {{dq_dimension_mismatch}}
UNION ALL SELECT 'vessel_overlaps', count(*) FROM {{dq_vessel_overlaps}}
UNION ALL SELECT 'master_log_drift', count(*) FROM {{dq_master_log_drift}}
UNION ALL SELECT 'position_chain_breaks', count(*) FROM {{dq_position_chain_breaks}}
