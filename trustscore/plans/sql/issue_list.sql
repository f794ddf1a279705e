-- Failed critical and warning checks as issue lines; TABLE stands for a table-level check.
SELECT run_id, rule, column_name, severity, '[' || coalesce(column_name, 'TABLE') || '] ' || message AS issue
FROM check_history WHERE NOT passed AND severity IN ('critical', 'warning')
