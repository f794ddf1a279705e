-- The first 100 orders (by order_id) without a customer, with the total of such orders.
SELECT *, (SELECT count(*) FROM shop_orders WHERE customer_id IS NULL) AS null_total
FROM (SELECT * FROM shop_orders WHERE customer_id IS NULL ORDER BY order_id LIMIT 100)
