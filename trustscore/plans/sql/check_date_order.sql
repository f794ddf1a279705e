-- Staff contracts whose end date precedes their start date.
WITH s AS (SELECT count(*) AS n_rows, count_if(contract_end_date < contract_start_date) AS bad FROM staff),
p AS (SELECT bad, CASE WHEN n_rows > 0 THEN ((20000 * bad + n_rows) // (2 * n_rows)) / 100.0 ELSE 0.0 END AS bad_pct FROM s)
SELECT 'contract_start_date → contract_end_date' AS column_name, 'consistency' AS check_type, CAST(bad AS BIGINT) AS bad_count,
  bad_pct, bad = 0 AS passed,
  CASE WHEN bad_pct >= 30 THEN 'critical' WHEN bad_pct >= 5 THEN 'warning' WHEN bad_pct > 0 THEN 'info' ELSE 'pass' END AS severity,
  round(greatest(0, 100 - pow(bad_pct, 1.2)), 2) AS score
FROM p
