-- Missing values of shoppers where empty and space-only text is missing; blank_count is the non-null part.
WITH t AS (
  SELECT count(*) AS n_rows,
    count_if(customer_id IS NULL) AS customer_id__n, count_if(trim(customer_id, ' ') = '') AS customer_id__b,
    count_if(first_name IS NULL) AS first_name__n, count_if(trim(first_name, ' ') = '') AS first_name__b,
    count_if(last_name IS NULL) AS last_name__n, count_if(trim(last_name, ' ') = '') AS last_name__b,
    count_if(email IS NULL) AS email__n, count_if(trim(email, ' ') = '') AS email__b,
    count_if(phone IS NULL) AS phone__n, count_if(trim(phone, ' ') = '') AS phone__b,
    count_if(age IS NULL) AS age__n, count_if(trim(age, ' ') = '') AS age__b,
    count_if(city IS NULL) AS city__n, count_if(trim(city, ' ') = '') AS city__b,
    count_if(signup_date IS NULL) AS signup_date__n, count_if(trim(signup_date, ' ') = '') AS signup_date__b,
    count_if(lifetime_value IS NULL) AS lifetime_value__n, count_if(trim(lifetime_value, ' ') = '') AS lifetime_value__b
  FROM shoppers),
u AS (SELECT n_rows, split_part(k, '__', 1) AS column_name, split_part(k, '__', 2) AS kind, v
      FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME k VALUE v)),
w AS (SELECT column_name, max(n_rows) AS total_rows, sum(v) FILTER (WHERE kind = 'n') AS nulls,
        sum(v) FILTER (WHERE kind = 'b') AS blanks FROM u GROUP BY column_name)
SELECT column_name, total_rows, CAST(nulls + blanks AS BIGINT) AS missing_count, CAST(blanks AS BIGINT) AS blank_count,
  CASE WHEN total_rows > 0 THEN ((20000 * (nulls + blanks) + total_rows) // (2 * total_rows)) / 100.0 ELSE 0.0 END AS missing_pct
FROM w
