-- Sample standard deviation (4 decimals) of the numeric columns of payments, NaN and infinities ignored.
SELECT 'amount' AS column_name, count(amount) FILTER (WHERE (lower(CAST(amount AS VARCHAR)) NOT IN ('nan', 'inf', '-inf'))) AS n,
  round(stddev_samp(amount) FILTER (WHERE (lower(CAST(amount AS VARCHAR)) NOT IN ('nan', 'inf', '-inf'))), 4) AS std_value FROM payments
UNION ALL SELECT 'is_flagged', count(is_flagged), round(stddev_samp(is_flagged), 4) FROM payments
