-- Delivered revenue per buyer state and city, and its share of the total.
WITH places AS (SELECT state, city, SUM(total_amount)::DECIMAL(38,2) AS revenue
                FROM order_headers JOIN buyers USING (customer_id) WHERE status = 'Delivered' GROUP BY ALL)
SELECT state, city, revenue, 100 * revenue::DOUBLE / NULLIF(SUM(revenue) OVER (), 0)::DOUBLE AS share_pct FROM places
