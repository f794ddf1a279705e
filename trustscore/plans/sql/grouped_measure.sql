-- Rows, values used, sum and mean of payment amount per category exactly as stored.
SELECT category, count(*) AS rows, count(amount) FILTER (WHERE NOT (lower(CAST(amount AS VARCHAR)) = 'nan')) AS n,
  sum(amount) FILTER (WHERE NOT (lower(CAST(amount AS VARCHAR)) = 'nan')) AS sum_amount, avg(amount) FILTER (WHERE NOT (lower(CAST(amount AS VARCHAR)) = 'nan')) AS avg_amount
FROM payments GROUP BY category
