-- Highest and lowest price per category.
SELECT category, MAX(unit_price) AS max_price, MIN(unit_price) AS min_price
FROM products GROUP BY category
