-- Text columns of shop_orders with 2..20 distinct values where upper-casing merges some.
WITH t AS (
  SELECT 'customer_id' AS column_name, count(DISTINCT customer_id) AS d, count(DISTINCT upper(customer_id)) AS ud FROM shop_orders
  UNION ALL SELECT 'order_date', count(DISTINCT order_date), count(DISTINCT upper(order_date)) FROM shop_orders
  UNION ALL SELECT 'ship_date', count(DISTINCT ship_date), count(DISTINCT upper(ship_date)) FROM shop_orders
  UNION ALL SELECT 'status', count(DISTINCT status), count(DISTINCT upper(status)) FROM shop_orders
  UNION ALL SELECT 'region', count(DISTINCT region), count(DISTINCT upper(region)) FROM shop_orders)
SELECT column_name, 'consistency' AS check_type, d AS distinct_count, d - ud AS bad_count, false AS passed,
  'warning' AS severity, 80.0 AS score
FROM t WHERE d BETWEEN 2 AND 20 AND ud < d
