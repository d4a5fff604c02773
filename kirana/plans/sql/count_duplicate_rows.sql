-- Rows, distinct rows (row_no left out) and copies.
WITH d AS (SELECT DISTINCT product_id, title, category, initial_price, discount, final_price,
                           rating, ratings_count, brand, seller, url FROM listings)
SELECT (SELECT COUNT(*) FROM listings) AS rows, (SELECT COUNT(*) FROM d) AS distinct_rows,
       (SELECT COUNT(*) FROM listings) - (SELECT COUNT(*) FROM d) AS duplicate_rows
