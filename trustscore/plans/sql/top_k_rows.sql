-- The ten largest payments (null and NaN ignored), ties by transaction_id then arrival.
SELECT CAST(row_number() OVER (ORDER BY amount DESC, transaction_id, received_at) AS INTEGER) AS rank, *
FROM (SELECT * FROM payments WHERE amount IS NOT NULL AND NOT (lower(CAST(amount AS VARCHAR)) = 'nan')
      ORDER BY amount DESC, transaction_id, received_at LIMIT 10)
