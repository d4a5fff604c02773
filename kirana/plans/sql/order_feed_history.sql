-- Each new state of an order in the feed, from its delivery to that of the next state.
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
states AS (SELECT min(row_no) AS row_no, order_id, customer_id, order_date, status, total_amount
           FROM loaded WHERE accepted GROUP BY ALL),
arrived AS (SELECT s.*, received_at FROM states s ASOF LEFT JOIN feed_deliveries d ON s.row_no >= d.first_row_no)
SELECT row_no, order_id, customer_id, order_date, status, total_amount, received_at AS valid_from,
       lead(received_at) OVER later AS valid_to, lead(row_no) OVER later IS NULL AS is_current
FROM arrived WINDOW later AS (PARTITION BY order_id ORDER BY row_no)
