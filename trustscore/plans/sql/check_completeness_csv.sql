-- Completeness of shoppers as a CSV source: null, empty and space-only text are missing.
WITH t AS (
  SELECT count(*) AS n_rows,
    count_if(customer_id IS NULL OR trim(customer_id, ' ') = '') AS customer_id,
    count_if(first_name IS NULL OR trim(first_name, ' ') = '') AS first_name,
    count_if(last_name IS NULL OR trim(last_name, ' ') = '') AS last_name,
    count_if(email IS NULL OR trim(email, ' ') = '') AS email,
    count_if(phone IS NULL OR trim(phone, ' ') = '') AS phone,
    count_if(age IS NULL OR trim(age, ' ') = '') AS age,
    count_if(city IS NULL OR trim(city, ' ') = '') AS city,
    count_if(signup_date IS NULL OR trim(signup_date, ' ') = '') AS signup_date,
    count_if(lifetime_value IS NULL OR trim(lifetime_value, ' ') = '') AS lifetime_value
  FROM shoppers),
u AS (SELECT * FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE bad_count)),
p AS (SELECT column_name, bad_count,
        CASE WHEN n_rows > 0 THEN ((20000 * bad_count + n_rows) // (2 * n_rows)) / 100.0 ELSE 0.0 END AS bad_pct FROM u)
SELECT column_name, 'completeness' AS check_type, bad_count, bad_pct, bad_pct < 5 AS passed,
  CASE WHEN bad_pct >= 30 THEN 'critical' WHEN bad_pct >= 5 THEN 'warning' WHEN bad_pct > 0 THEN 'info' ELSE 'pass' END AS severity,
  round(greatest(0, 100 - pow(bad_pct, 1.2)), 2) AS score
FROM p
