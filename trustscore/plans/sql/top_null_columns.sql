-- The fifteen columns of payments, shop_orders and staff with the highest null share.
WITH p AS (
  SELECT 'payments' AS table_name, count(*) AS n_rows,
    count_if(transaction_id IS NULL) AS transaction_id, count_if(payer_id IS NULL) AS payer_id,
    count_if(amount IS NULL OR (lower(CAST(amount AS VARCHAR)) = 'nan')) AS amount, count_if(currency IS NULL) AS currency,
    count_if(transaction_date IS NULL) AS transaction_date, count_if(merchant IS NULL) AS merchant,
    count_if(category IS NULL) AS category, count_if(is_flagged IS NULL) AS is_flagged,
    count_if(received_at IS NULL) AS received_at, count_if(memo IS NULL) AS memo FROM payments),
o AS (
  SELECT 'shop_orders' AS table_name, count(*) AS n_rows,
    count_if(order_id IS NULL) AS order_id, count_if(customer_id IS NULL) AS customer_id,
    count_if(product_id IS NULL) AS product_id, count_if(quantity IS NULL) AS quantity,
    count_if(unit_price IS NULL OR (lower(CAST(unit_price AS VARCHAR)) = 'nan')) AS unit_price, count_if(order_date IS NULL) AS order_date,
    count_if(ship_date IS NULL) AS ship_date, count_if(status IS NULL) AS status,
    count_if(region IS NULL) AS region, count_if(updated_at IS NULL) AS updated_at FROM shop_orders),
s AS (
  SELECT 'staff' AS table_name, count(*) AS n_rows,
    count_if(emp_id IS NULL) AS emp_id, count_if(full_name IS NULL) AS full_name, count_if(department IS NULL) AS department,
    count_if(salary IS NULL OR (lower(CAST(salary AS VARCHAR)) = 'nan')) AS salary, count_if(age IS NULL) AS age, count_if(hire_date IS NULL) AS hire_date,
    count_if(last_login IS NULL) AS last_login, count_if(contract_start_date IS NULL) AS contract_start_date,
    count_if(contract_end_date IS NULL) AS contract_end_date, count_if(is_active IS NULL) AS is_active,
    count_if(fax_number IS NULL) AS fax_number FROM staff),
u AS (SELECT * FROM (UNPIVOT p ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE nulls)
      UNION ALL SELECT * FROM (UNPIVOT o ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE nulls)
      UNION ALL SELECT * FROM (UNPIVOT s ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE nulls)),
q AS (SELECT table_name, column_name,
        CASE WHEN n_rows > 0 THEN ((20000 * nulls + n_rows) // (2 * n_rows)) / 100.0 ELSE 0.0 END AS null_pct FROM u)
SELECT CAST(row_number() OVER (ORDER BY null_pct DESC, column_name DESC, table_name DESC) AS INTEGER) AS rank,
  table_name, column_name, null_pct
FROM q ORDER BY null_pct DESC, column_name DESC, table_name DESC LIMIT 15
