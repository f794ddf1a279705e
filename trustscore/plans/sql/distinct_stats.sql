-- Exact distinct non-null values per shop_orders column and their share of all rows.
WITH t AS (
  SELECT count(*) AS n_rows,
    count(DISTINCT order_id) AS order_id, count(DISTINCT customer_id) AS customer_id,
    count(DISTINCT product_id) AS product_id, count(DISTINCT quantity) AS quantity,
    count(DISTINCT unit_price) FILTER (WHERE NOT (lower(CAST(unit_price AS VARCHAR)) = 'nan')) AS unit_price, count(DISTINCT order_date) AS order_date,
    count(DISTINCT ship_date) AS ship_date, count(DISTINCT status) AS status,
    count(DISTINCT region) AS region, count(DISTINCT updated_at) AS updated_at
  FROM shop_orders),
u AS (SELECT * FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE distinct_count))
SELECT column_name, n_rows AS total_rows, distinct_count,
  CASE WHEN n_rows > 0 THEN ((20000 * distinct_count + n_rows) // (2 * n_rows)) / 100.0 ELSE 0.0 END AS uniqueness_pct
FROM u
