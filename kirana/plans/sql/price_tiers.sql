-- Price tier of every product.
SELECT product_id, product_name, unit_price,
       CASE WHEN unit_price < 1000 THEN 'Budget'
            WHEN unit_price BETWEEN 1000 AND 3000 THEN 'Mid-Range'
            ELSE 'Premium' END AS price_tier
FROM products
