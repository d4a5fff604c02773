-- Every violation of the store's declared rules as (table_name, rule, key_value).
SELECT DISTINCT * FROM (
  SELECT 'buyers' AS table_name, 'primary_key' AS rule, customer_id AS key_value FROM buyers
    WHERE customer_id IN (SELECT customer_id FROM buyers GROUP BY customer_id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'buyers', 'required:customer_id', customer_id FROM buyers WHERE customer_id IS NULL
  UNION ALL SELECT 'buyers', 'required:first_name', customer_id FROM buyers WHERE first_name IS NULL
  UNION ALL SELECT 'buyers', 'required:last_name', customer_id FROM buyers WHERE last_name IS NULL
  UNION ALL SELECT 'buyers', 'required:email', customer_id FROM buyers WHERE email IS NULL
  UNION ALL SELECT 'buyers', 'required:city', customer_id FROM buyers WHERE city IS NULL
  UNION ALL SELECT 'buyers', 'required:state', customer_id FROM buyers WHERE state IS NULL
  UNION ALL SELECT 'buyers', 'required:join_date', customer_id FROM buyers WHERE join_date IS NULL
  UNION ALL SELECT 'buyers', 'length:first_name', customer_id FROM buyers WHERE length(first_name) > 50
  UNION ALL SELECT 'buyers', 'length:last_name', customer_id FROM buyers WHERE length(last_name) > 50
  UNION ALL SELECT 'buyers', 'length:email', customer_id FROM buyers WHERE length(email) > 100
  UNION ALL SELECT 'buyers', 'length:city', customer_id FROM buyers WHERE length(city) > 50
  UNION ALL SELECT 'buyers', 'length:state', customer_id FROM buyers WHERE length(state) > 50
  UNION ALL SELECT 'buyers', 'unique:email', customer_id FROM buyers
    WHERE email IN (SELECT email FROM buyers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)

  UNION ALL SELECT 'products', 'primary_key', product_id FROM products
    WHERE product_id IN (SELECT product_id FROM products GROUP BY product_id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'products', 'required:product_id', product_id FROM products WHERE product_id IS NULL
  UNION ALL SELECT 'products', 'required:product_name', product_id FROM products WHERE product_name IS NULL
  UNION ALL SELECT 'products', 'required:category', product_id FROM products WHERE category IS NULL
  UNION ALL SELECT 'products', 'required:brand', product_id FROM products WHERE brand IS NULL
  UNION ALL SELECT 'products', 'required:unit_price', product_id FROM products WHERE unit_price IS NULL
  UNION ALL SELECT 'products', 'required:stock_qty', product_id FROM products WHERE stock_qty IS NULL
  UNION ALL SELECT 'products', 'check:unit_price', product_id FROM products WHERE unit_price <= 0
  UNION ALL SELECT 'products', 'check:stock_qty', product_id FROM products WHERE stock_qty < 0
  UNION ALL SELECT 'products', 'length:product_name', product_id FROM products WHERE length(product_name) > 100
  UNION ALL SELECT 'products', 'length:category', product_id FROM products WHERE length(category) > 50
  UNION ALL SELECT 'products', 'length:brand', product_id FROM products WHERE length(brand) > 50

  UNION ALL SELECT 'order_headers', 'primary_key', order_id FROM order_headers
    WHERE order_id IN (SELECT order_id FROM order_headers GROUP BY order_id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'order_headers', 'required:order_id', order_id FROM order_headers WHERE order_id IS NULL
  UNION ALL SELECT 'order_headers', 'required:customer_id', order_id FROM order_headers WHERE customer_id IS NULL
  UNION ALL SELECT 'order_headers', 'required:order_date', order_id FROM order_headers WHERE order_date IS NULL
  UNION ALL SELECT 'order_headers', 'required:status', order_id FROM order_headers WHERE status IS NULL
  UNION ALL SELECT 'order_headers', 'required:total_amount', order_id FROM order_headers WHERE total_amount IS NULL
  UNION ALL SELECT 'order_headers', 'check:total_amount', order_id FROM order_headers WHERE total_amount < 0
  UNION ALL SELECT 'order_headers', 'check:status', order_id FROM order_headers
    WHERE status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
  UNION ALL SELECT 'order_headers', 'length:status', order_id FROM order_headers WHERE length(status) > 20
  UNION ALL SELECT 'order_headers', 'foreign_key:customer_id', order_id FROM order_headers o
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = o.customer_id)

  UNION ALL SELECT 'order_lines', 'primary_key', item_id FROM order_lines
    WHERE item_id IN (SELECT item_id FROM order_lines GROUP BY item_id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'order_lines', 'required:item_id', item_id FROM order_lines WHERE item_id IS NULL
  UNION ALL SELECT 'order_lines', 'required:order_id', item_id FROM order_lines WHERE order_id IS NULL
  UNION ALL SELECT 'order_lines', 'required:product_id', item_id FROM order_lines WHERE product_id IS NULL
  UNION ALL SELECT 'order_lines', 'required:quantity', item_id FROM order_lines WHERE quantity IS NULL
  UNION ALL SELECT 'order_lines', 'required:unit_price', item_id FROM order_lines WHERE unit_price IS NULL
  UNION ALL SELECT 'order_lines', 'check:quantity', item_id FROM order_lines WHERE quantity <= 0
  UNION ALL SELECT 'order_lines', 'check:unit_price', item_id FROM order_lines WHERE unit_price <= 0
  UNION ALL SELECT 'order_lines', 'check:discount_pct', item_id FROM order_lines
    WHERE discount_pct < 0 OR discount_pct > 100
  UNION ALL SELECT 'order_lines', 'foreign_key:order_id', item_id FROM order_lines l
    WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = l.order_id)
  UNION ALL SELECT 'order_lines', 'foreign_key:product_id', item_id FROM order_lines l
    WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
)
