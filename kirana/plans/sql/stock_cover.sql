-- Units of each product sold in the last 90 days of orders, and the days that its stock lasts at that rate.
WITH recent AS (SELECT DISTINCT order_id FROM order_headers
                WHERE order_date > (SELECT MAX(order_date) FROM order_headers) - 90 AND status <> 'Cancelled'),
sold AS (SELECT product_id, SUM(quantity)::BIGINT AS units FROM (SELECT DISTINCT * FROM order_lines)
         WHERE quantity > 0 AND order_id IN (SELECT order_id FROM recent) GROUP BY ALL)
SELECT product_id, product_name, category, stock_qty, COALESCE(units, 0) AS units_sold,
       CASE WHEN stock_qty IS NOT NULL AND units > 0 THEN 90.0::DOUBLE * GREATEST(stock_qty, 0) / units END AS days_left
FROM products LEFT JOIN sold USING (product_id)
