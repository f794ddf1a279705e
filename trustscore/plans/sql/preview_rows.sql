-- The five orders with the smallest order_id, ranked.
SELECT CAST(row_number() OVER (ORDER BY order_id) AS INTEGER) AS rank, *
FROM (SELECT * FROM shop_orders ORDER BY order_id LIMIT 5)
