-- The ten busiest payers (null is a payer): rows, share of all rows and amount total.
WITH g AS (SELECT payer_id, count(*) AS rows, sum(amount) FILTER (WHERE NOT (lower(CAST(amount AS VARCHAR)) = 'nan')) AS amount_sum FROM payments GROUP BY payer_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY rows DESC, payer_id ASC NULLS FIRST) AS INTEGER) AS rank, payer_id, rows,
        ((20000 * rows + (SELECT count(*) FROM payments)) // (2 * (SELECT count(*) FROM payments))) / 100.0 AS row_pct, amount_sum FROM g)
SELECT * FROM r WHERE rank <= 10
