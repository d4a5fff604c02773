-- Recorded against computed totals per (order_id, total_amount) of orders with lines.
SELECT o.order_id, o.total_amount AS recorded_total,
       ROUND(SUM(l.quantity * l.unit_price * (100 - l.discount_pct) * 0.01), 2)::DECIMAL(38,2) AS calculated_total
FROM order_headers o JOIN order_lines l ON o.order_id = l.order_id
GROUP BY o.order_id, o.total_amount
