-- One buyer per distinct email, with the orders of all accounts that share it.
WITH accounts AS (SELECT customer_id, NULLIF(lower(trim(email, ' ')), '') AS email, join_date, is_premium FROM buyers),
owned AS (SELECT *, CASE WHEN email IS NULL THEN customer_id
                         ELSE MIN(customer_id) OVER (PARTITION BY email) END AS owner_id FROM accounts),
placed AS (SELECT owner_id, COUNT(DISTINCT order_id) AS orders FROM order_headers JOIN owned USING (customer_id) GROUP BY ALL)
SELECT owner_id AS customer_id, COUNT(*) AS accounts, MAX(email) AS email, MIN(join_date) AS join_date,
       bool_or(is_premium) AS is_premium, COALESCE(MAX(orders), 0) AS orders
FROM owned LEFT JOIN placed USING (owner_id) GROUP BY owner_id
