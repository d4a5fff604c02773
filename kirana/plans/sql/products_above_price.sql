-- Electronics products priced strictly above 2000.
SELECT product_id, product_name, brand, unit_price
FROM products WHERE category = 'Electronics' AND unit_price > 2000
