-- Payments in total, flagged ones, and distinct transactions.
SELECT count(*) AS total_rows, count_if(is_flagged = 1) AS flagged_rows, count(DISTINCT transaction_id) AS distinct_transactions
FROM payments
