-- First five listings in file order.
SELECT * FROM listings ORDER BY row_no LIMIT 5
