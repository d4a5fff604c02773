-- Spend of delivered orders per buyer.
SELECT b.customer_id, b.first_name || ' ' || b.last_name AS customer,
       SUM(o.total_amount)::DECIMAL(38,2) AS total_spent
FROM order_headers o JOIN buyers b ON o.customer_id = b.customer_id
WHERE o.status = 'Delivered'
GROUP BY b.customer_id, b.first_name, b.last_name
