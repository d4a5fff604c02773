-- Five highest-priced products, ties to the lower id.
SELECT product_id, product_name, category, unit_price
FROM products WHERE unit_price IS NOT NULL
ORDER BY unit_price DESC, product_id LIMIT 5
