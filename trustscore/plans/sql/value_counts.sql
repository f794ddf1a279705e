-- The twenty most frequent merchants of payments (null is a value), ties by value with null first.
SELECT CAST(row_number() OVER (ORDER BY count DESC, merchant ASC NULLS FIRST) AS INTEGER) AS rank, merchant, count
FROM (SELECT merchant, count(*) AS count FROM payments GROUP BY merchant)
ORDER BY count DESC, merchant ASC NULLS FIRST LIMIT 20
