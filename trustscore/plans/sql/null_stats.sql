-- Rows and missing values per payments column (NaN counts as null), missing share in percent.
WITH t AS (
  SELECT count(*) AS n_rows,
    count_if(transaction_id IS NULL) AS transaction_id, count_if(payer_id IS NULL) AS payer_id,
    count_if(amount IS NULL OR (lower(CAST(amount AS VARCHAR)) = 'nan')) AS amount, count_if(currency IS NULL) AS currency,
    count_if(transaction_date IS NULL) AS transaction_date, count_if(merchant IS NULL) AS merchant,
    count_if(category IS NULL) AS category, count_if(is_flagged IS NULL) AS is_flagged,
    count_if(received_at IS NULL) AS received_at, count_if(memo IS NULL) AS memo
  FROM payments),
u AS (SELECT * FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE null_count))
SELECT column_name, n_rows AS total_rows, null_count,
  CASE WHEN n_rows > 0 THEN ((20000 * null_count + n_rows) // (2 * n_rows)) / 100.0 ELSE 0.0 END AS null_pct
FROM u
