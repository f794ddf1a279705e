-- Completed orders (exact status) whose order_date is a valid ISO date in 2024.
SELECT * FROM shop_orders
WHERE status = 'completed' AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND year(try_strptime(order_date, '%Y-%m-%d')) = 2024
