-- Distinct product categories.
SELECT DISTINCT category FROM products ORDER BY category NULLS FIRST
