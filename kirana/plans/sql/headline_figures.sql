-- Headline figures of the order store.
SELECT (SELECT COUNT(*) FROM order_headers) AS total_orders,
       (SELECT SUM(total_amount)::DECIMAL(38,2) FROM order_headers WHERE status = 'Delivered') AS delivered_revenue,
       (SELECT (SIGN(SUM(unit_price)) * FLOOR((ABS(SUM(unit_price)) * 100 * 2 + COUNT(unit_price)) / (2 * COUNT(unit_price))) / 100)::DECIMAL(38,2) FROM products) AS avg_product_price,
       (SELECT COUNT(DISTINCT product_id) FROM order_lines WHERE discount_pct > 0) AS discounted_products,
       (SELECT COUNT(*) FROM order_lines WHERE discount_pct > 0) AS discounted_lines
