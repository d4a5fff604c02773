-- Orders with their buyer's name.
SELECT o.order_id, o.order_date, b.first_name, b.last_name, o.total_amount
FROM order_headers o JOIN buyers b ON o.customer_id = b.customer_id
