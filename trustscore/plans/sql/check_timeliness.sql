-- Stale (before 2026-07-01 minus 365 days) and future dates per date column of staff.
WITH d AS (
  SELECT 'hire_date' AS column_name,
    CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(hire_date, '%Y-%m-%d') AS DATE) END AS v
  FROM staff
  UNION ALL SELECT 'last_login',
    CASE WHEN regexp_full_match(last_login, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(last_login, '%Y-%m-%d') AS DATE) END FROM staff
  UNION ALL SELECT 'contract_start_date', contract_start_date FROM staff
  UNION ALL SELECT 'contract_end_date', contract_end_date FROM staff),
s AS (SELECT column_name, count(*) AS n_rows, count(v) AS nn, min(v) AS min_date, max(v) AS max_date,
        count_if(v < DATE '2026-07-01' - INTERVAL 365 DAY) AS stale, count_if(v > DATE '2026-07-01') AS future
      FROM d GROUP BY column_name),
p AS (SELECT *, CASE WHEN n_rows > 0 THEN ((20000 * stale + n_rows) // (2 * n_rows)) / 100.0 ELSE 0.0 END AS stale_pct FROM s WHERE nn > 0)
SELECT column_name, 'timeliness' AS check_type, min_date, max_date, stale AS stale_count, stale_pct, future AS future_count,
  stale_pct <= 30 AND future = 0 AS passed,
  CASE WHEN stale_pct <= 30 AND future = 0 THEN 'pass' WHEN stale_pct >= 30 THEN 'critical' WHEN stale_pct >= 5 THEN 'warning'
       WHEN stale_pct > 0 THEN 'info' ELSE 'pass' END AS severity,
  round(greatest(0, 100 - pow(stale_pct, 1.2)), 2) AS score
FROM p
