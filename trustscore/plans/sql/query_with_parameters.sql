SELECT merchant_code, any_value(merchant_name) AS merchant_name, count(*) AS payment_rows, sum(amount) AS amount_sum
FROM payments JOIN merchants ON merchant = merchant_code
WHERE segment = 'Travel' AND amount >= 1000 AND lower(CAST(amount AS VARCHAR)) <> 'nan' AND received_at >= TIMESTAMP '2025-01-01'
GROUP BY merchant_code
