WITH sales AS (
    SELECT DISTINCT product_id, order_date, l.order_id, item_id, unit_price FROM order_lines l
    JOIN (SELECT order_id, min(order_date) AS order_date FROM order_headers GROUP BY order_id) o ON o.order_id = l.order_id
    WHERE unit_price > 0 AND order_date IS NOT NULL),
compared AS (
    SELECT *, lag(unit_price) OVER (PARTITION BY product_id ORDER BY order_date, order_id, item_id, unit_price) AS old_price
    FROM sales)
SELECT product_id, order_date, order_id, item_id, old_price, unit_price AS new_price,
       100 * (unit_price - old_price)::DOUBLE / old_price AS change_pct
FROM compared WHERE unit_price <> old_price
