-- Buyers per join month and the share whose latest order is 3, 6 and 12 or more months after it.
WITH last AS (
  SELECT customer_id, date_trunc('month', MAX(order_date))::DATE AS last_month
  FROM order_headers WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY customer_id),
c AS (
  SELECT date_trunc('month', b.join_date)::DATE AS cohort_month,
         date_diff('month', date_trunc('month', b.join_date)::DATE, l.last_month) AS months
  FROM buyers b LEFT JOIN last l ON b.customer_id = l.customer_id
  WHERE b.join_date IS NOT NULL)
SELECT cohort_month, COUNT(*) AS buyers,
       100.0 * COUNT(*) FILTER (WHERE months >= 3) / COUNT(*) AS retained_3m_pct,
       100.0 * COUNT(*) FILTER (WHERE months >= 6) / COUNT(*) AS retained_6m_pct,
       100.0 * COUNT(*) FILTER (WHERE months >= 12) / COUNT(*) AS retained_12m_pct
FROM c GROUP BY cohort_month
