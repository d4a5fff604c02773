-- Orders and spend per buyer row, buyers without orders included.
SELECT b.customer_id, b.first_name || ' ' || b.last_name AS customer, b.is_premium,
       COUNT(o.order_id) AS total_orders,
       SUM(o.total_amount)::DECIMAL(38,2) AS lifetime_value
FROM buyers b LEFT JOIN order_headers o ON b.customer_id = o.customer_id
GROUP BY b.customer_id, b.first_name, b.last_name, b.is_premium
