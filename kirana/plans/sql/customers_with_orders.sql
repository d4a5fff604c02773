-- Every buyer with each order, buyers without orders kept.
SELECT b.customer_id, b.first_name, b.last_name, o.order_id, o.order_date, o.status
FROM buyers b LEFT JOIN order_headers o ON b.customer_id = o.customer_id
