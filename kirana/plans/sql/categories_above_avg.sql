-- Categories whose exact mean price is above 2000.
SELECT category,
       (SIGN(SUM(unit_price)) * FLOOR((ABS(SUM(unit_price)) * 100 * 2 + COUNT(unit_price)) / (2 * COUNT(unit_price))) / 100)::DECIMAL(38,2) AS avg_price
FROM products GROUP BY category
HAVING SUM(unit_price) > 2000 * COUNT(unit_price)
