-- The first 100 orders (by order_id) with a null or NaN in any column, with how many columns are null.
WITH c AS (
  SELECT *, CAST((order_id IS NULL)::INT + (customer_id IS NULL)::INT + (product_id IS NULL)::INT + (quantity IS NULL)::INT
    + (unit_price IS NULL OR (lower(CAST(unit_price AS VARCHAR)) = 'nan'))::INT + (order_date IS NULL)::INT + (ship_date IS NULL)::INT
    + (status IS NULL)::INT + (region IS NULL)::INT + (updated_at IS NULL)::INT AS INTEGER) AS null_columns
  FROM shop_orders)
SELECT * FROM c WHERE null_columns > 0 ORDER BY order_id LIMIT 100
