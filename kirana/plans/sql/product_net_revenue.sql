-- Discounted line revenue per product.
SELECT p.product_id, p.product_name, p.category,
       SUM(l.quantity * l.unit_price * (100 - l.discount_pct) * 0.01)::DECIMAL(38,6) AS net_revenue
FROM order_lines l JOIN products p ON l.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.category
