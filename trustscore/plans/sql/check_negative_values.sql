-- Signed measures of shop_orders (quantity, unit_price) that hold values below zero.
WITH t AS (SELECT count(*) AS n_rows,
             count_if(quantity < 0) AS q_bad, min(quantity) AS q_min,
             count_if(unit_price < 0 AND NOT (lower(CAST(unit_price AS VARCHAR)) = 'nan')) AS p_bad, min(unit_price) FILTER (WHERE NOT (lower(CAST(unit_price AS VARCHAR)) = 'nan')) AS p_min
           FROM shop_orders),
u AS (SELECT 'quantity' AS column_name, n_rows, q_bad AS bad, CAST(q_min AS DOUBLE) AS min_value FROM t
      UNION ALL SELECT 'unit_price', n_rows, p_bad, p_min FROM t),
p AS (SELECT *, CASE WHEN n_rows > 0 THEN ((20000 * bad + n_rows) // (2 * n_rows)) / 100.0 ELSE 0.0 END AS bad_pct FROM u WHERE bad > 0)
SELECT column_name, 'validity' AS check_type, CAST(bad AS BIGINT) AS bad_count, bad_pct, min_value, false AS passed,
  CASE WHEN bad_pct >= 30 THEN 'critical' WHEN bad_pct >= 5 THEN 'warning' WHEN bad_pct > 0 THEN 'info' ELSE 'pass' END AS severity,
  round(greatest(0, 100 - pow(bad_pct, 1.2)), 2) AS score
FROM p
