-- Orders and revenue per month number.
SELECT CAST(month(order_date) AS INTEGER) AS month, COUNT(*) AS orders,
       SUM(total_amount)::DECIMAL(38,2) AS revenue
FROM order_headers GROUP BY 1
