-- Count, mean, minimum and maximum payment amount, null and NaN ignored.
SELECT count(amount) FILTER (WHERE NOT (lower(CAST(amount AS VARCHAR)) = 'nan')) AS n,
  avg(amount) FILTER (WHERE NOT (lower(CAST(amount AS VARCHAR)) = 'nan')) AS avg_amount,
  min(amount) FILTER (WHERE NOT (lower(CAST(amount AS VARCHAR)) = 'nan')) AS min_amount,
  max(amount) FILTER (WHERE NOT (lower(CAST(amount AS VARCHAR)) = 'nan')) AS max_amount
FROM payments
