-- Saved checks of dimension completeness with severity critical.
SELECT run_id, table_name, check_type, rule, column_name, passed, severity, score, bad_count, message
FROM check_history WHERE check_type = 'completeness' AND severity = 'critical'
