-- Orders breaking a row-level rule, with the sorted names of the rules broken.
WITH d AS (
  SELECT order_id, customer_id, quantity, unit_price,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d') END AS od,
    CASE WHEN regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ship_date, '%Y-%m-%d') END AS sd
  FROM shop_orders),
r AS (SELECT order_id, list_sort(list_filter([
        CASE WHEN customer_id IS NULL THEN 'null_customer' END,
        CASE WHEN quantity < 0 THEN 'negative_quantity' END,
        CASE WHEN unit_price < 0 AND NOT (lower(CAST(unit_price AS VARCHAR)) = 'nan') THEN 'negative_price' END,
        CASE WHEN sd < od THEN 'ship_before_order' END], lambda x: x IS NOT NULL)) AS rules FROM d)
SELECT order_id, rules FROM r WHERE len(rules) > 0
