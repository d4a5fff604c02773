-- The orders, unchanged: the written layout must hold exactly the input rows.
SELECT order_id, customer_id, order_date, status, total_amount FROM order_headers
