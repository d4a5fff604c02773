-- Row counts, orphan lines and orders whose recorded total differs from their lines.
WITH per_order AS (
  SELECT order_id, ROUND(SUM(quantity * unit_price * (100 - discount_pct) * 0.01), 2) AS calc
  FROM order_lines GROUP BY order_id)
SELECT 'rows:buyers' AS "check", COUNT(*)::BIGINT AS value FROM buyers
UNION ALL SELECT 'rows:products', COUNT(*) FROM products
UNION ALL SELECT 'rows:order_headers', COUNT(*) FROM order_headers
UNION ALL SELECT 'rows:order_lines', COUNT(*) FROM order_lines
UNION ALL SELECT 'orphan_items', COUNT(*) FROM order_lines l
  WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = l.order_id)
     OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
UNION ALL SELECT 'total_mismatches', COUNT(DISTINCT o.order_id)
  FROM order_headers o JOIN per_order p ON o.order_id = p.order_id
  WHERE o.total_amount <> p.calc
