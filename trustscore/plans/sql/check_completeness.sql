-- Share of nulls per column of shop_orders (NaN counts as null), with severity and penalty score.
WITH t AS (
  SELECT count(*) AS n_rows,
    count_if(order_id IS NULL) AS order_id, count_if(customer_id IS NULL) AS customer_id,
    count_if(product_id IS NULL) AS product_id, count_if(quantity IS NULL) AS quantity,
    count_if(unit_price IS NULL OR (lower(CAST(unit_price AS VARCHAR)) = 'nan')) AS unit_price, count_if(order_date IS NULL) AS order_date,
    count_if(ship_date IS NULL) AS ship_date, count_if(status IS NULL) AS status,
    count_if(region IS NULL) AS region, count_if(updated_at IS NULL) AS updated_at
  FROM shop_orders),
u AS (SELECT * FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE bad_count)),
p AS (SELECT column_name, bad_count,
        CASE WHEN n_rows > 0 THEN ((20000 * bad_count + n_rows) // (2 * n_rows)) / 100.0 ELSE 0.0 END AS bad_pct FROM u)
SELECT column_name, 'completeness' AS check_type, bad_count, bad_pct, bad_pct < 5 AS passed,
  CASE WHEN bad_pct >= 30 THEN 'critical' WHEN bad_pct >= 5 THEN 'warning' WHEN bad_pct > 0 THEN 'info' ELSE 'pass' END AS severity,
  round(greatest(0, 100 - pow(bad_pct, 1.2)), 2) AS score
FROM p
