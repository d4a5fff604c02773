SELECT concat_ws(',', CASE WHEN grouping(month_start) = 0 THEN 'month_start' END, CASE WHEN grouping(status) = 0 THEN 'status' END,
                 CASE WHEN grouping(state) = 0 THEN 'state' END) AS grouped_by,
       month_start, status, state, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers, sum(total_amount) AS revenue
FROM (SELECT o.*, date_trunc('month', order_date)::DATE AS month_start, state
      FROM order_headers o LEFT JOIN buyers b ON b.customer_id = o.customer_id)
GROUP BY CUBE (month_start, status, state) HAVING count(*) > 0
