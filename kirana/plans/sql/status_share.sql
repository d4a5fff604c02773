-- Share of each status among all order rows.
SELECT status, COUNT(*) AS order_count,
       100.0 * COUNT(*) / (SELECT COUNT(*) FROM order_headers) AS share_pct
FROM order_headers GROUP BY status
