-- Line items shipped before their order was placed.
WITH s AS (SELECT count(*) AS n_rows, count_if(l.l_shipdate < o.o_orderdate) AS bad
           FROM lineitem l LEFT JOIN orders o ON o.o_orderkey = l.l_orderkey),
p AS (SELECT n_rows, bad, CASE WHEN n_rows > 0 THEN ((20000 * bad + n_rows) // (2 * n_rows)) / 100.0 ELSE 0.0 END AS bad_pct FROM s)
SELECT 'consistency' AS check_type, n_rows AS total_rows, bad AS bad_count, bad_pct, bad = 0 AS passed,
  CASE WHEN bad_pct >= 30 THEN 'critical' WHEN bad_pct >= 5 THEN 'warning' WHEN bad_pct > 0 THEN 'info' ELSE 'pass' END AS severity,
  round(greatest(0, 100 - pow(bad_pct, 1.2)), 2) AS score
FROM p
