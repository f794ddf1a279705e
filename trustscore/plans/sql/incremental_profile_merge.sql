-- The merged stored profile equals a profile of the whole payments table.
SELECT 'transaction_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE transaction_id IS NULL) AS null_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value FROM payments
UNION ALL SELECT 'payer_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE payer_id IS NULL) AS null_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value FROM payments
UNION ALL SELECT 'amount' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE amount IS NULL OR (lower(CAST(amount AS VARCHAR)) = 'nan')) AS null_count, min(amount) FILTER (WHERE NOT (lower(CAST(amount AS VARCHAR)) = 'nan')) AS min_value, max(amount) FILTER (WHERE NOT (lower(CAST(amount AS VARCHAR)) = 'nan')) AS max_value, round(avg(amount) FILTER (WHERE NOT (lower(CAST(amount AS VARCHAR)) = 'nan')), 4) AS mean_value FROM payments
UNION ALL SELECT 'currency' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE currency IS NULL) AS null_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value FROM payments
UNION ALL SELECT 'transaction_date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE transaction_date IS NULL) AS null_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value FROM payments
UNION ALL SELECT 'merchant' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE merchant IS NULL) AS null_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value FROM payments
UNION ALL SELECT 'category' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE category IS NULL) AS null_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value FROM payments
UNION ALL SELECT 'is_flagged' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE is_flagged IS NULL) AS null_count, CAST(min(is_flagged) AS DOUBLE) AS min_value, CAST(max(is_flagged) AS DOUBLE) AS max_value, round(avg(is_flagged), 4) AS mean_value FROM payments
UNION ALL SELECT 'received_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE received_at IS NULL) AS null_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value FROM payments
UNION ALL SELECT 'memo' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE memo IS NULL) AS null_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value FROM payments
