-- Null counts of three buyer columns.
SELECT SUM(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_customer_id,
       SUM(CASE WHEN email IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_email,
       SUM(CASE WHEN city IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_city
FROM buyers
