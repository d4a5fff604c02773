-- Mean price per category, rounded half away from zero from the exact mean (in cents).
SELECT category,
       CASE WHEN COUNT(unit_price) > 0 THEN
         (SIGN(SUM(unit_price)) * FLOOR((ABS(SUM(unit_price)) * 100 * 2 + COUNT(unit_price)) / (2 * COUNT(unit_price))) / 100)::DECIMAL(38,2)
       END AS avg_unit_price
FROM products GROUP BY category
