-- Age columns of staff outside 0..120.
SELECT 'age' AS column_name, 'validity' AS check_type, CAST(min(age) AS DOUBLE) AS min_value, CAST(max(age) AS DOUBLE) AS max_value,
  count_if(age > 120 OR age < 0) AS bad_count, false AS passed, 'warning' AS severity, 70.0 AS score
FROM staff
HAVING max(age) > 120 OR min(age) < 0
