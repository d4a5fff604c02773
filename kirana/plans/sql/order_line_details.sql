-- Order lines with product name and the line's own price and discount.
SELECT o.order_id, l.item_id, p.product_name, l.quantity, l.unit_price, l.discount_pct
FROM order_headers o
JOIN order_lines l ON o.order_id = l.order_id
JOIN products p ON l.product_id = p.product_id
