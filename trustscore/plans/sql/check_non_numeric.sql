-- Declared-numeric text columns of shoppers holding values that are not numbers.
WITH t AS (
  SELECT count(*) AS n_rows,
    count_if(age IS NOT NULL AND trim(age, ' ') <> '' AND NOT regexp_full_match(trim(age, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS age,
    count_if(lifetime_value IS NOT NULL AND trim(lifetime_value, ' ') <> '' AND NOT regexp_full_match(trim(lifetime_value, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS lifetime_value
  FROM shoppers),
u AS (SELECT * FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE bad_count)),
p AS (SELECT column_name, bad_count,
        CASE WHEN n_rows > 0 THEN ((20000 * bad_count + n_rows) // (2 * n_rows)) / 100.0 ELSE 0.0 END AS bad_pct FROM u)
SELECT column_name, 'schema' AS check_type, bad_count, bad_pct, bad_count = 0 AS passed,
  CASE WHEN bad_pct >= 30 THEN 'critical' WHEN bad_pct >= 5 THEN 'warning' WHEN bad_pct > 0 THEN 'info' ELSE 'pass' END AS severity,
  round(greatest(0, 100 - pow(bad_pct, 1.2)), 2) AS score
FROM p
