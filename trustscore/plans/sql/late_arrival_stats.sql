-- Per transaction month: rows, rows landing more than a day late or before their date, and the largest lag.
WITH d AS (
  SELECT CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS txn_day, received_at
  FROM payments),
l AS (SELECT date_trunc('month', txn_day) AS month, CAST(received_at AS DATE) - txn_day AS lag_days FROM d)
SELECT CAST(month AS DATE) AS month, count(*) AS rows, CAST(coalesce(count_if(lag_days > 1), 0) AS BIGINT) AS late_rows, CAST(coalesce(count_if(lag_days < 0), 0) AS BIGINT) AS early_rows,
  CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM l GROUP BY month
