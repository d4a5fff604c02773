-- Orders from 10 to 25 August 2024 that are not Cancelled.
SELECT order_id, order_date, status, total_amount
FROM order_headers
WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' AND status <> 'Cancelled'
