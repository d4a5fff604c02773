-- Products per tier and the five cheapest names of each.
WITH t AS (
  SELECT product_id, product_name, unit_price,
         CASE WHEN unit_price < 1000 THEN 'Budget'
              WHEN unit_price BETWEEN 1000 AND 3000 THEN 'Mid-Range'
              ELSE 'Premium' END AS price_tier
  FROM products),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY price_tier ORDER BY unit_price ASC NULLS LAST, product_id) AS rk
  FROM t)
SELECT price_tier, COUNT(*) AS product_count,
       LIST(product_name ORDER BY rk) FILTER (WHERE rk <= 5) AS cheapest_names
FROM r GROUP BY price_tier
