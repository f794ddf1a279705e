-- Groups of identical shoppers rows (nulls equal) and the surplus copies they hold.
WITH g AS (SELECT count(*) AS c FROM shoppers
           GROUP BY customer_id, first_name, last_name, email, phone, age, city, signup_date, lifetime_value),
s AS (SELECT sum(c) AS n_rows, count_if(c > 1) AS groups, coalesce(sum(c - 1), 0) AS bad FROM g),
p AS (SELECT groups, bad, CASE WHEN n_rows > 0 THEN ((20000 * bad + n_rows) // (2 * n_rows)) / 100.0 ELSE 0.0 END AS bad_pct FROM s)
SELECT 'uniqueness' AS check_type, CAST(groups AS BIGINT) AS duplicate_groups, CAST(bad AS BIGINT) AS bad_count, bad_pct,
  bad = 0 AS passed,
  CASE WHEN bad_pct >= 30 THEN 'critical' WHEN bad_pct >= 5 THEN 'warning' WHEN bad_pct > 0 THEN 'info' ELSE 'pass' END AS severity,
  round(greatest(0, 100 - pow(bad_pct, 1.2)), 2) AS score
FROM p
