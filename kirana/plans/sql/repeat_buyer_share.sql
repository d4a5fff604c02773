-- Buyers with a Delivered order per month, repeat buyers (two or more) and their share.
WITH per_buyer AS (
  SELECT date_trunc('month', order_date)::DATE AS month_start, customer_id, COUNT(*) AS n
  FROM order_headers
  WHERE status = 'Delivered' AND order_date IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY 1, 2)
SELECT month_start, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       100.0 * COUNT(*) FILTER (WHERE n >= 2) / COUNT(*) AS repeat_share_pct
FROM per_buyer GROUP BY month_start
