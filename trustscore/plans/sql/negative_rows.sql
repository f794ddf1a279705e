-- The first 100 negative payments by transaction_id and arrival, with the total of negative payments.
SELECT *, (SELECT count(*) FROM payments WHERE amount < 0 AND NOT (lower(CAST(amount AS VARCHAR)) = 'nan')) AS negative_total
FROM (SELECT * FROM payments WHERE amount < 0 AND NOT (lower(CAST(amount AS VARCHAR)) = 'nan') ORDER BY transaction_id, received_at LIMIT 100)
