-- Delivered against other non-null statuses.
SELECT SUM(CASE WHEN status = 'Delivered' THEN 1 ELSE 0 END)::BIGINT AS delivered_count,
       SUM(CASE WHEN status <> 'Delivered' THEN 1 ELSE 0 END)::BIGINT AS not_delivered_count
FROM order_headers
