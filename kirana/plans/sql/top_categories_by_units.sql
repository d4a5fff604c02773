-- Units sold per category.
SELECT p.category, SUM(l.quantity)::BIGINT AS units_sold
FROM order_lines l JOIN products p ON l.product_id = p.product_id
GROUP BY p.category
