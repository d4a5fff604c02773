-- Revenue of Delivered orders.
SELECT SUM(total_amount)::DECIMAL(38,2) AS delivered_revenue
FROM order_headers WHERE status = 'Delivered'
