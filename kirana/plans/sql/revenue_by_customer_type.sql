-- Distinct orders and revenue per premium flag.
SELECT b.is_premium, CASE WHEN b.is_premium THEN 'Premium' ELSE 'Standard' END AS customer_type,
       COUNT(DISTINCT o.order_id) AS orders, SUM(o.total_amount)::DECIMAL(38,2) AS total_revenue
FROM order_headers o JOIN buyers b ON o.customer_id = b.customer_id
GROUP BY b.is_premium
