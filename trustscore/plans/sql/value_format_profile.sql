WITH texts AS (
    SELECT 'payments' AS table_name, UNNEST([{'c': 'transaction_id', 'v': transaction_id}, {'c': 'payer_id', 'v': payer_id}, {'c': 'currency', 'v': currency},
        {'c': 'transaction_date', 'v': transaction_date}, {'c': 'merchant', 'v': merchant}, {'c': 'category', 'v': category}, {'c': 'memo', 'v': memo}]) AS x
    FROM payments
    UNION ALL
    SELECT 'shoppers', UNNEST([{'c': 'customer_id', 'v': customer_id}, {'c': 'first_name', 'v': first_name}, {'c': 'last_name', 'v': last_name},
        {'c': 'email', 'v': email}, {'c': 'phone', 'v': phone}, {'c': 'age', 'v': age}, {'c': 'city', 'v': city}, {'c': 'signup_date', 'v': signup_date},
        {'c': 'lifetime_value', 'v': lifetime_value}])
    FROM shoppers
), rows_of AS (SELECT 'payments' AS table_name, count(*) AS n FROM payments UNION ALL SELECT 'shoppers', count(*) FROM shoppers),
formats AS (
    SELECT table_name, x.c AS column_name, regexp_replace(regexp_replace(x.v, '\p{L}+', 'A', 'g'), '[0-9]+', '9', 'g') AS format,
           count(*) AS value_rows, min(x.v) AS example
    FROM texts GROUP BY ALL
)
SELECT table_name, column_name, format, value_rows, ((20000 * value_rows + n) // (2 * n)) / 100.0 AS row_pct, example
FROM formats JOIN rows_of USING (table_name)
