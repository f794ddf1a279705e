WITH found AS (
    SELECT 'payments' AS table_name, 'payer_id' AS column_name, 'shoppers' AS parent_table, payer_id AS value,
           payer_id IS NOT NULL AND payer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) AS bad FROM payments
    UNION ALL
    SELECT 'payments', 'merchant', 'merchants', merchant,
           merchant IS NOT NULL AND merchant NOT IN (SELECT merchant_code FROM merchants WHERE merchant_code IS NOT NULL) FROM payments
    UNION ALL
    SELECT 'shop_orders', 'customer_id', 'shoppers', customer_id,
           customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'product_id', 'products', CAST(product_id AS VARCHAR),
           product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) FROM shop_orders
), counted AS (
    SELECT table_name, column_name, parent_table, count(*) FILTER (bad) AS bad_count, count(DISTINCT value) FILTER (bad) AS distinct_bad,
           ((20000 * count(*) FILTER (bad) + count(*)) // (2 * count(*))) / 100.0 AS bad_pct
    FROM found GROUP BY ALL
)
SELECT table_name, column_name, parent_table, 'consistency' AS check_type, bad_count, distinct_bad, CAST(bad_pct AS DOUBLE) AS bad_pct,
       bad_count = 0 AS passed,
       CASE WHEN bad_pct >= 30 THEN 'critical' WHEN bad_pct >= 5 THEN 'warning' WHEN bad_pct > 0 THEN 'info' ELSE 'pass' END AS severity,
       round(greatest(0, 100 - pow(bad_pct, 1.2)), 2) AS score
FROM counted
