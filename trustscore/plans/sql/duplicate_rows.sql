-- Each shoppers row occurring more than once, with its number of copies.
SELECT customer_id, first_name, last_name, email, phone, age, city, signup_date, lifetime_value, count(*) AS copies
FROM shoppers
GROUP BY customer_id, first_name, last_name, email, phone, age, city, signup_date, lifetime_value
HAVING count(*) > 1
