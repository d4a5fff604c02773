-- Rows in, kept and rejected per table of a validated load.
WITH b AS (SELECT DISTINCT * FROM buyers),
b_ok AS (
  SELECT * FROM b
  WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND email IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND join_date IS NOT NULL
    AND length(first_name) <= 50 AND length(last_name) <= 50 AND length(email) <= 100
    AND length(city) <= 50 AND length(state) <= 50
    AND customer_id NOT IN (SELECT customer_id FROM b GROUP BY customer_id HAVING COUNT(*) > 1)
    AND email NOT IN (SELECT email FROM b WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)),
p AS (SELECT DISTINCT * FROM products),
p_ok AS (
  SELECT * FROM p
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
    AND brand IS NOT NULL AND unit_price IS NOT NULL AND stock_qty IS NOT NULL
    AND unit_price > 0 AND stock_qty >= 0
    AND length(product_name) <= 100 AND length(category) <= 50 AND length(brand) <= 50
    AND product_id NOT IN (SELECT product_id FROM p GROUP BY product_id HAVING COUNT(*) > 1)),
o AS (SELECT DISTINCT * FROM order_headers),
o_ok AS (
  SELECT * FROM o
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
    AND status IS NOT NULL AND total_amount IS NOT NULL
    AND total_amount >= 0 AND status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
    AND length(status) <= 20
    AND order_id NOT IN (SELECT order_id FROM o GROUP BY order_id HAVING COUNT(*) > 1)
    AND customer_id IN (SELECT customer_id FROM b_ok)),
l AS (SELECT DISTINCT * FROM order_lines),
l_ok AS (
  SELECT * FROM l
  WHERE item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity IS NOT NULL AND unit_price IS NOT NULL
    AND quantity > 0 AND unit_price > 0
    AND (discount_pct IS NULL OR discount_pct BETWEEN 0 AND 100)
    AND item_id NOT IN (SELECT item_id FROM l GROUP BY item_id HAVING COUNT(*) > 1)
    AND order_id IN (SELECT order_id FROM o_ok)
    AND product_id IN (SELECT product_id FROM p_ok))
SELECT 'buyers' AS table_name, (SELECT COUNT(*) FROM buyers) AS rows_in,
       (SELECT COUNT(*) FROM b_ok) AS rows_kept, (SELECT COUNT(*) FROM b) - (SELECT COUNT(*) FROM b_ok) AS rows_rejected
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM p_ok),
       (SELECT COUNT(*) FROM p) - (SELECT COUNT(*) FROM p_ok)
UNION ALL SELECT 'order_headers', (SELECT COUNT(*) FROM order_headers), (SELECT COUNT(*) FROM o_ok),
       (SELECT COUNT(*) FROM o) - (SELECT COUNT(*) FROM o_ok)
UNION ALL SELECT 'order_lines', (SELECT COUNT(*) FROM order_lines), (SELECT COUNT(*) FROM l_ok),
       (SELECT COUNT(*) FROM l) - (SELECT COUNT(*) FROM l_ok)
