-- Checks of each run in display order: critical, warning, info, pass; then dimension, rule, column (null first).
SELECT run_id, rule, column_name, severity, check_type,
  CAST(row_number() OVER (PARTITION BY run_id ORDER BY
    CASE severity WHEN 'critical' THEN 0 WHEN 'warning' THEN 1 WHEN 'info' THEN 2 WHEN 'pass' THEN 3 ELSE 4 END,
    check_type, rule, column_name NULLS FIRST) AS INTEGER) AS display_rank
FROM check_history
