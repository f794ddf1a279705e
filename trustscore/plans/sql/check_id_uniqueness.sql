-- Identifier columns of payments (name token 'id'): rows minus distinct non-null values count against them.
WITH t AS (SELECT count(*) AS n_rows, count(DISTINCT transaction_id) AS transaction_id, count(DISTINCT payer_id) AS payer_id
           FROM payments),
u AS (SELECT * FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE d)),
p AS (SELECT column_name, n_rows, d,
        CASE WHEN n_rows > 0 THEN ((20000 * d + n_rows) // (2 * n_rows)) ELSE 0 END AS u_h FROM u),
q AS (SELECT column_name, n_rows, d, u_h / 100.0 AS uniqueness_pct, (10000 - u_h) / 100.0 AS bad_pct FROM p)
SELECT column_name, 'uniqueness' AS check_type, uniqueness_pct, CAST(n_rows - d AS BIGINT) AS bad_count, bad_pct,
  bad_pct < 1 AS passed,
  CASE WHEN bad_pct >= 30 THEN 'critical' WHEN bad_pct >= 5 THEN 'warning' WHEN bad_pct > 0 THEN 'info' ELSE 'pass' END AS severity,
  round(greatest(0, 100 - pow(bad_pct, 1.2)), 2) AS score
FROM q
