-- Full column profile of the order table, one row per column.
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST(1 AS INTEGER) AS ordinal,
  'bigint' AS data_type, t.n AS total_rows, count(*) FILTER (WHERE order_id IS NULL) AS null_count,
  CASE WHEN t.n > 0 THEN ((20000 * count(*) FILTER (WHERE order_id IS NULL) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT order_id) AS distinct_count, CASE WHEN t.n > 0 THEN ((20000 * count(DISTINCT order_id) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS uniqueness_pct,
  CAST(min(order_id) AS DOUBLE) AS min_value, CAST(max(order_id) AS DOUBLE) AS max_value, round(avg(order_id), 4) AS mean_value, round(stddev_samp(order_id), 4) AS std_value
FROM shop_orders, (SELECT count(*) AS n FROM shop_orders) t GROUP BY t.n
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, CAST(2 AS INTEGER) AS ordinal,
  'string' AS data_type, t.n AS total_rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_count,
  CASE WHEN t.n > 0 THEN ((20000 * count(*) FILTER (WHERE customer_id IS NULL) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT customer_id) AS distinct_count, CASE WHEN t.n > 0 THEN ((20000 * count(DISTINCT customer_id) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS uniqueness_pct,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value
FROM shop_orders, (SELECT count(*) AS n FROM shop_orders) t GROUP BY t.n
UNION ALL
SELECT 'shop_orders' AS table_name, 'product_id' AS column_name, CAST(3 AS INTEGER) AS ordinal,
  'bigint' AS data_type, t.n AS total_rows, count(*) FILTER (WHERE product_id IS NULL) AS null_count,
  CASE WHEN t.n > 0 THEN ((20000 * count(*) FILTER (WHERE product_id IS NULL) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT product_id) AS distinct_count, CASE WHEN t.n > 0 THEN ((20000 * count(DISTINCT product_id) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS uniqueness_pct,
  CAST(min(product_id) AS DOUBLE) AS min_value, CAST(max(product_id) AS DOUBLE) AS max_value, round(avg(product_id), 4) AS mean_value, round(stddev_samp(product_id), 4) AS std_value
FROM shop_orders, (SELECT count(*) AS n FROM shop_orders) t GROUP BY t.n
UNION ALL
SELECT 'shop_orders' AS table_name, 'quantity' AS column_name, CAST(4 AS INTEGER) AS ordinal,
  'bigint' AS data_type, t.n AS total_rows, count(*) FILTER (WHERE quantity IS NULL) AS null_count,
  CASE WHEN t.n > 0 THEN ((20000 * count(*) FILTER (WHERE quantity IS NULL) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT quantity) AS distinct_count, CASE WHEN t.n > 0 THEN ((20000 * count(DISTINCT quantity) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS uniqueness_pct,
  CAST(min(quantity) AS DOUBLE) AS min_value, CAST(max(quantity) AS DOUBLE) AS max_value, round(avg(quantity), 4) AS mean_value, round(stddev_samp(quantity), 4) AS std_value
FROM shop_orders, (SELECT count(*) AS n FROM shop_orders) t GROUP BY t.n
UNION ALL
SELECT 'shop_orders' AS table_name, 'unit_price' AS column_name, CAST(5 AS INTEGER) AS ordinal,
  'double' AS data_type, t.n AS total_rows, count(*) FILTER (WHERE unit_price IS NULL OR (lower(CAST(unit_price AS VARCHAR)) = 'nan')) AS null_count,
  CASE WHEN t.n > 0 THEN ((20000 * count(*) FILTER (WHERE unit_price IS NULL OR (lower(CAST(unit_price AS VARCHAR)) = 'nan')) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT unit_price) FILTER (WHERE NOT (lower(CAST(unit_price AS VARCHAR)) = 'nan')) AS distinct_count, CASE WHEN t.n > 0 THEN ((20000 * count(DISTINCT unit_price) FILTER (WHERE NOT (lower(CAST(unit_price AS VARCHAR)) = 'nan')) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS uniqueness_pct,
  CAST(min(unit_price) FILTER (WHERE NOT (lower(CAST(unit_price AS VARCHAR)) = 'nan')) AS DOUBLE) AS min_value, CAST(max(unit_price) FILTER (WHERE NOT (lower(CAST(unit_price AS VARCHAR)) = 'nan')) AS DOUBLE) AS max_value, round(avg(unit_price) FILTER (WHERE NOT (lower(CAST(unit_price AS VARCHAR)) = 'nan')), 4) AS mean_value, round(stddev_samp(unit_price) FILTER (WHERE NOT (lower(CAST(unit_price AS VARCHAR)) = 'nan') AND NOT (lower(CAST(unit_price AS VARCHAR)) IN ('inf', '-inf', 'infinity', '-infinity'))), 4) AS std_value
FROM shop_orders, (SELECT count(*) AS n FROM shop_orders) t GROUP BY t.n
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, CAST(6 AS INTEGER) AS ordinal,
  'string' AS data_type, t.n AS total_rows, count(*) FILTER (WHERE order_date IS NULL) AS null_count,
  CASE WHEN t.n > 0 THEN ((20000 * count(*) FILTER (WHERE order_date IS NULL) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT order_date) AS distinct_count, CASE WHEN t.n > 0 THEN ((20000 * count(DISTINCT order_date) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS uniqueness_pct,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value
FROM shop_orders, (SELECT count(*) AS n FROM shop_orders) t GROUP BY t.n
UNION ALL
SELECT 'shop_orders' AS table_name, 'ship_date' AS column_name, CAST(7 AS INTEGER) AS ordinal,
  'string' AS data_type, t.n AS total_rows, count(*) FILTER (WHERE ship_date IS NULL) AS null_count,
  CASE WHEN t.n > 0 THEN ((20000 * count(*) FILTER (WHERE ship_date IS NULL) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT ship_date) AS distinct_count, CASE WHEN t.n > 0 THEN ((20000 * count(DISTINCT ship_date) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS uniqueness_pct,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value
FROM shop_orders, (SELECT count(*) AS n FROM shop_orders) t GROUP BY t.n
UNION ALL
SELECT 'shop_orders' AS table_name, 'status' AS column_name, CAST(8 AS INTEGER) AS ordinal,
  'string' AS data_type, t.n AS total_rows, count(*) FILTER (WHERE status IS NULL) AS null_count,
  CASE WHEN t.n > 0 THEN ((20000 * count(*) FILTER (WHERE status IS NULL) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT status) AS distinct_count, CASE WHEN t.n > 0 THEN ((20000 * count(DISTINCT status) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS uniqueness_pct,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value
FROM shop_orders, (SELECT count(*) AS n FROM shop_orders) t GROUP BY t.n
UNION ALL
SELECT 'shop_orders' AS table_name, 'region' AS column_name, CAST(9 AS INTEGER) AS ordinal,
  'string' AS data_type, t.n AS total_rows, count(*) FILTER (WHERE region IS NULL) AS null_count,
  CASE WHEN t.n > 0 THEN ((20000 * count(*) FILTER (WHERE region IS NULL) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT region) AS distinct_count, CASE WHEN t.n > 0 THEN ((20000 * count(DISTINCT region) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS uniqueness_pct,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value
FROM shop_orders, (SELECT count(*) AS n FROM shop_orders) t GROUP BY t.n
UNION ALL
SELECT 'shop_orders' AS table_name, 'updated_at' AS column_name, CAST(10 AS INTEGER) AS ordinal,
  'timestamp_ntz' AS data_type, t.n AS total_rows, count(*) FILTER (WHERE updated_at IS NULL) AS null_count,
  CASE WHEN t.n > 0 THEN ((20000 * count(*) FILTER (WHERE updated_at IS NULL) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS null_pct,
  count(DISTINCT updated_at) AS distinct_count, CASE WHEN t.n > 0 THEN ((20000 * count(DISTINCT updated_at) + t.n) // (2 * t.n)) / 100.0 ELSE 0.0 END AS uniqueness_pct,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value
FROM shop_orders, (SELECT count(*) AS n FROM shop_orders) t GROUP BY t.n
