-- Buyers of one state who joined during 2024.
SELECT customer_id, first_name, last_name, city, join_date
FROM buyers
WHERE state = 'Shaluila' AND join_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
