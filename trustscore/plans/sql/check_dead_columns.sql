-- Columns of staff and merchants whose null share rounds to 100 %.
WITH t AS (
  SELECT 'staff' AS table_name, count(*) AS n_rows,
    count_if(emp_id IS NULL) AS emp_id, count_if(full_name IS NULL) AS full_name, count_if(department IS NULL) AS department,
    count_if(salary IS NULL OR (lower(CAST(salary AS VARCHAR)) = 'nan')) AS salary, count_if(age IS NULL) AS age, count_if(hire_date IS NULL) AS hire_date,
    count_if(last_login IS NULL) AS last_login, count_if(contract_start_date IS NULL) AS contract_start_date,
    count_if(contract_end_date IS NULL) AS contract_end_date, count_if(is_active IS NULL) AS is_active,
    count_if(fax_number IS NULL) AS fax_number
  FROM staff),
m AS (
  SELECT 'merchants' AS table_name, count(*) AS n_rows,
    count_if(merchant_code IS NULL) AS merchant_code, count_if(merchant_name IS NULL) AS merchant_name,
    count_if(country IS NULL) AS country, count_if(segment IS NULL) AS segment, count_if(onboarded_at IS NULL) AS onboarded_at,
    count_if(contact_email IS NULL) AS contact_email, count_if(fax_number IS NULL) AS fax_number
  FROM merchants),
u AS (SELECT * FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE nulls)
      UNION ALL SELECT * FROM (UNPIVOT m ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE nulls)),
p AS (SELECT table_name, column_name, n_rows,
        CASE WHEN n_rows > 0 THEN ((20000 * nulls + n_rows) // (2 * n_rows)) / 100.0 ELSE 0.0 END AS null_pct FROM u)
SELECT table_name, column_name, 'schema' AS check_type, null_pct, false AS passed, 'critical' AS severity, 0.0 AS score
FROM p WHERE n_rows > 0 AND null_pct = 100
