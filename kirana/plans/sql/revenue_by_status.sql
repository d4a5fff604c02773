-- Row count and revenue per status.
SELECT status, COUNT(*) AS order_count, SUM(total_amount)::DECIMAL(38,2) AS total_revenue
FROM order_headers GROUP BY status
