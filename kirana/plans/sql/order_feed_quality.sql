-- Feed rows per day of arrival, with the column that is most often at fault.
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
judged AS (SELECT *, accepted AND row_number() OVER (
               PARTITION BY accepted, order_id, customer_id, order_date, status, total_amount ORDER BY row_no) > 1 AS again FROM loaded),
arrived AS (SELECT j.*, received_at::DATE AS day FROM judged j ASOF LEFT JOIN feed_deliveries d ON j.row_no >= d.first_row_no),
bad AS (SELECT day, fault, count(*) AS n FROM (SELECT day, unnest(string_split(faults, ',')) AS fault FROM arrived WHERE faults <> '')
        GROUP BY day, fault QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, list_position(
            ['order_id', 'customer_id', 'order_date', 'status', 'total_amount'], fault)) = 1)
SELECT a.day, count(*) AS received, count(*) FILTER (NOT accepted) AS rejected, count(*) FILTER (again) AS repeated,
       any_value(fault) AS top_fault, coalesce(any_value(n), 0) AS top_fault_rows
FROM arrived a LEFT JOIN bad b ON a.day IS NOT DISTINCT FROM b.day GROUP BY a.day
