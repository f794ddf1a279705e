-- The nine tables of the source with their row and column counts.
SELECT 'payments' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'payments') AS INTEGER) AS column_count FROM payments
UNION ALL SELECT 'shop_orders' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'shop_orders') AS INTEGER) AS column_count FROM shop_orders
UNION ALL SELECT 'products' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'products') AS INTEGER) AS column_count FROM products
UNION ALL SELECT 'merchants' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'merchants') AS INTEGER) AS column_count FROM merchants
UNION ALL SELECT 'staff' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'staff') AS INTEGER) AS column_count FROM staff
UNION ALL SELECT 'shoppers' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'shoppers') AS INTEGER) AS column_count FROM shoppers
UNION ALL SELECT 'check_history' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'check_history') AS INTEGER) AS column_count FROM check_history
UNION ALL SELECT 'query_log' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'query_log') AS INTEGER) AS column_count FROM query_log
UNION ALL SELECT 'upload_lines' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'upload_lines') AS INTEGER) AS column_count FROM upload_lines
