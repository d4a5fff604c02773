-- Rows in, kept and rejected per table once orders are brought up to date from
-- the feed and each person's accounts are one buyer.
WITH loaded AS (
  WITH typed AS (
    SELECT row_no,
           CASE WHEN regexp_full_match(trim(order_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(order_id, ' ') AS BIGINT) END AS order_id,
           CASE WHEN regexp_full_match(trim(customer_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer_id, ' ') AS BIGINT) END AS customer_id,
           CASE WHEN regexp_full_match(trim(order_date, ' '), '\d{4}-\d\d-\d\d') THEN TRY_CAST(trim(order_date, ' ') AS DATE) END AS order_date,
           status,
           CASE WHEN regexp_full_match(trim(total_amount, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(total_amount, ' ') AS DECIMAL(12,2)) END AS total_amount
    FROM order_feed),
  judged AS (
    SELECT *, concat_ws(',',
      CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN customer_id IS NULL THEN 'customer_id' END,
      CASE WHEN order_date IS NULL THEN 'order_date' END,
      CASE WHEN COALESCE(status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled'), true) THEN 'status' END,
      CASE WHEN COALESCE(total_amount < 0, true) THEN 'total_amount' END) AS faults
    FROM typed)
  SELECT row_no, order_id, customer_id, order_date, status, total_amount, faults = '' AS accepted, faults FROM judged),
sent AS (SELECT order_id, customer_id, order_date, status, total_amount, MIN(row_no) AS row_no
         FROM loaded WHERE accepted GROUP BY ALL),
latest AS (SELECT * FROM sent QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY row_no DESC) = 1),
current_orders AS (
  SELECT order_id, customer_id, order_date, status, total_amount FROM latest
  UNION ALL
  SELECT order_id, customer_id, order_date, status, total_amount FROM order_headers
  WHERE order_id NOT IN (SELECT order_id FROM latest)),
owned AS (
  SELECT * REPLACE (NULLIF(lower(trim(email, ' ')), '') AS email),
         CASE WHEN NULLIF(lower(trim(email, ' ')), '') IS NULL THEN customer_id
              ELSE MIN(customer_id) OVER (PARTITION BY lower(trim(email, ' '))) END AS owner_id
  FROM buyers),
people AS (
  SELECT owner_id AS customer_id, arg_min_null(first_name, customer_id) AS first_name, arg_min_null(last_name, customer_id) AS last_name,
         MAX(email) AS email, arg_min_null(city, customer_id) AS city, arg_min_null(state, customer_id) AS state,
         MIN(join_date) AS join_date, bool_or(is_premium) AS is_premium
  FROM owned GROUP BY owner_id),
moved AS (
  SELECT o.order_id, COALESCE(w.owner_id, o.customer_id) AS customer_id, o.order_date, o.status, o.total_amount
  FROM current_orders o LEFT JOIN owned w USING (customer_id)),
b AS (SELECT DISTINCT * FROM people),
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
o AS (SELECT DISTINCT * FROM moved),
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
SELECT 'buyers' AS table_name, (SELECT COUNT(*) FROM people) AS rows_in,
       (SELECT COUNT(*) FROM b_ok) AS rows_kept, (SELECT COUNT(*) FROM b) - (SELECT COUNT(*) FROM b_ok) AS rows_rejected
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM p_ok),
       (SELECT COUNT(*) FROM p) - (SELECT COUNT(*) FROM p_ok)
UNION ALL SELECT 'order_headers', (SELECT COUNT(*) FROM moved), (SELECT COUNT(*) FROM o_ok),
       (SELECT COUNT(*) FROM o) - (SELECT COUNT(*) FROM o_ok)
UNION ALL SELECT 'order_lines', (SELECT COUNT(*) FROM order_lines), (SELECT COUNT(*) FROM l_ok),
       (SELECT COUNT(*) FROM l) - (SELECT COUNT(*) FROM l_ok)
