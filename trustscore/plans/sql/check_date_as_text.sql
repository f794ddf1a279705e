-- Text columns of payments named like dates whose values are mostly ISO dates.
SELECT 'transaction_date' AS column_name, 'schema' AS check_type, count(transaction_date) AS non_null_count,
  count_if(regexp_matches(transaction_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS bad_count, false AS passed,
  'info' AS severity, 85.0 AS score
FROM payments
HAVING count_if(regexp_matches(transaction_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')) * 2 > count(transaction_date)
