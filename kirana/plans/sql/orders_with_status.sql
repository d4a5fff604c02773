-- Orders whose status is exactly Delivered.
SELECT order_id, customer_id, order_date, status, total_amount
FROM order_headers WHERE status = 'Delivered'
