-- Number of order rows.
SELECT COUNT(*) AS total_orders FROM order_headers
