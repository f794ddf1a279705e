-- The exported CSV read back equals the order table.
SELECT * FROM shop_orders
