-- Present values of products' text columns that are empty once spaces are trimmed.
WITH t AS (
  SELECT count(*) AS n_rows,
    count_if(trim(product_name, ' ') = '') AS product_name, count_if(trim(category, ' ') = '') AS category,
    count_if(trim(supplier_id, ' ') = '') AS supplier_id, count_if(trim(last_updated, ' ') = '') AS last_updated
  FROM products),
u AS (SELECT * FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE bad_count)),
p AS (SELECT column_name, bad_count,
        CASE WHEN n_rows > 0 THEN ((20000 * bad_count + n_rows) // (2 * n_rows)) / 100.0 ELSE 0.0 END AS bad_pct FROM u)
SELECT column_name, 'empty_strings' AS check_type, bad_count, bad_pct, bad_pct = 0 AS passed,
  CASE WHEN bad_pct >= 30 THEN 'critical' WHEN bad_pct >= 5 THEN 'warning' WHEN bad_pct > 0 THEN 'info' ELSE 'pass' END AS severity,
  round(greatest(0, 100 - pow(bad_pct, 1.2)), 2) AS score
FROM p
