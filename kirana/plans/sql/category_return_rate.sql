-- Units sold and units of Returned or Refunded orders per product category.
WITH ret AS (
  SELECT order_id, MAX(CASE WHEN status IN ('Returned', 'Refunded') THEN 1 ELSE 0 END) AS r
  FROM order_headers GROUP BY order_id),
c AS (
  SELECT p.category,
         COALESCE(SUM(l.quantity), 0)::BIGINT AS units,
         COALESCE(SUM(CASE WHEN ret.r = 1 THEN l.quantity END), 0)::BIGINT AS returned_units
  FROM order_lines l
  JOIN products p ON l.product_id = p.product_id
  LEFT JOIN ret ON ret.order_id = l.order_id
  GROUP BY p.category)
SELECT category, units, returned_units,
       CASE WHEN units > 0 THEN 100.0 * returned_units / units END AS return_rate_pct
FROM c
