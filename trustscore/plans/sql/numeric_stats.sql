-- Minimum, maximum and mean (4 decimals) of the numeric columns of staff.
SELECT 'emp_id' AS column_name, count(emp_id) AS non_null_count, CAST(min(emp_id) AS DOUBLE) AS min_value,
  CAST(max(emp_id) AS DOUBLE) AS max_value, round(avg(emp_id), 4) AS mean_value FROM staff
UNION ALL SELECT 'salary', count(salary) FILTER (WHERE NOT (lower(CAST(salary AS VARCHAR)) = 'nan')), min(salary) FILTER (WHERE NOT (lower(CAST(salary AS VARCHAR)) = 'nan')),
  max(salary) FILTER (WHERE NOT (lower(CAST(salary AS VARCHAR)) = 'nan')), round(avg(salary) FILTER (WHERE NOT (lower(CAST(salary AS VARCHAR)) = 'nan')), 4) FROM staff
UNION ALL SELECT 'age', count(age), CAST(min(age) AS DOUBLE), CAST(max(age) AS DOUBLE), round(avg(age), 4) FROM staff
UNION ALL SELECT 'is_active', count(is_active), CAST(min(is_active) AS DOUBLE), CAST(max(is_active) AS DOUBLE),
  round(avg(is_active), 4) FROM staff
