-- Per check series (table, rule, column; null column its own value): runs, pass/fail flips, failures, last outcome.
WITH s AS (
  SELECT table_name, rule, column_name, passed, profiled_at, run_id,
    lag(passed) OVER (PARTITION BY table_name, rule, column_name ORDER BY profiled_at, run_id) AS prev,
    row_number() OVER (PARTITION BY table_name, rule, column_name ORDER BY profiled_at DESC, run_id DESC) AS back
  FROM check_history)
SELECT table_name, rule, column_name, count(*) AS runs, count(*) FILTER (WHERE prev IS NOT NULL AND passed <> prev) AS flips,
  count(*) FILTER (WHERE NOT passed) AS failed_runs, bool_or(passed) FILTER (WHERE back = 1) AS last_passed
FROM s GROUP BY table_name, rule, column_name
