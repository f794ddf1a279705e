-- Payment values strictly beyond mean +- 4 sample standard deviations (both rounded to 4 decimals).
WITH f AS (
  SELECT 'amount' AS column_name, round(avg(amount) FILTER (WHERE NOT (lower(CAST(amount AS VARCHAR)) = 'nan')), 4) AS m,
         round(stddev_samp(amount) FILTER (WHERE (lower(CAST(amount AS VARCHAR)) NOT IN ('nan', 'inf', '-inf'))), 4) AS s FROM payments
  UNION ALL SELECT 'is_flagged', round(avg(is_flagged), 4), round(stddev_samp(is_flagged), 4) FROM payments),
c AS (
  SELECT f.column_name, f.m, f.s, (SELECT count(*) FROM payments) AS n_rows,
    CASE f.column_name
      WHEN 'amount' THEN (SELECT count_if(NOT (lower(CAST(amount AS VARCHAR)) = 'nan') AND (amount > f.m + 4 * f.s OR amount < f.m - 4 * f.s)) FROM payments)
      ELSE (SELECT count_if(is_flagged > f.m + 4 * f.s OR is_flagged < f.m - 4 * f.s) FROM payments) END AS bad
  FROM f WHERE f.s > 0),
p AS (SELECT *, CASE WHEN n_rows > 0 THEN ((20000 * bad + n_rows) // (2 * n_rows)) / 100.0 ELSE 0.0 END AS bad_pct FROM c)
SELECT column_name, 'accuracy' AS check_type, m AS mean_value, s AS std_value, bad AS bad_count, bad_pct, false AS passed,
  CASE WHEN bad_pct >= 30 THEN 'critical' WHEN bad_pct >= 5 THEN 'warning' ELSE 'info' END AS severity,
  round(greatest(0, 100 - pow(bad_pct, 1.2)), 2) AS score
FROM p WHERE bad_pct > 0
