-- Each batch validated alone against the store as given: accepted, orders, items, units.
WITH firsts AS (
  SELECT batch_id, order_id,
         arg_min({'customer_id': customer_id, 'status': status, 'total_amount': total_amount, 'lines': lines}, received_at) AS r
  FROM order_batches GROUP BY batch_id, order_id),
o AS (SELECT batch_id, order_id, r.customer_id AS customer_id, COALESCE(r.status, 'Pending') AS status, r.total_amount AS total_amount, r.lines AS lines
      FROM firsts),
i AS (SELECT batch_id, order_id, l.item_id AS item_id, l.product_id AS product_id, l.quantity AS quantity,
             l.unit_price AS unit_price, COALESCE(l.discount_pct, 0) AS discount_pct
      FROM (SELECT batch_id, order_id, UNNEST(lines) AS l FROM o)),
bad AS (
  SELECT batch_id FROM o WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = o.customer_id)
  UNION SELECT batch_id FROM o WHERE EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = o.order_id)
  UNION SELECT batch_id FROM o WHERE status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
  UNION SELECT batch_id FROM o WHERE NOT COALESCE(total_amount >= 0, false)
  UNION SELECT batch_id FROM i WHERE item_id IS NOT NULL GROUP BY batch_id, item_id HAVING COUNT(*) > 1
  UNION SELECT batch_id FROM i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
  UNION SELECT batch_id FROM i WHERE EXISTS (SELECT 1 FROM order_lines x WHERE x.item_id = i.item_id)
  UNION SELECT batch_id FROM i WHERE NOT COALESCE(quantity > 0, false)
  UNION SELECT batch_id FROM i WHERE NOT COALESCE(unit_price > 0, false)
  UNION SELECT batch_id FROM i WHERE NOT COALESCE(discount_pct BETWEEN 0 AND 100, false)
  UNION SELECT u.batch_id FROM (SELECT batch_id, product_id, SUM(quantity) AS units FROM i GROUP BY ALL) u
        JOIN products p ON p.product_id = u.product_id
        WHERE NOT COALESCE(p.stock_qty - u.units >= 0, false)),
oc AS (SELECT batch_id, COUNT(*) AS orders FROM o GROUP BY batch_id),
ic AS (SELECT batch_id, COUNT(*) AS items, SUM(quantity)::BIGINT AS units FROM i GROUP BY batch_id)
SELECT oc.batch_id, oc.batch_id NOT IN (SELECT batch_id FROM bad) AS accepted, oc.orders,
       COALESCE(ic.items, 0) AS items, COALESCE(ic.units, 0) AS units
FROM oc LEFT JOIN ic USING (batch_id)
