-- Rows, distinct product ids (null once) and repeats.
SELECT COUNT(*) AS rows,
       COUNT(DISTINCT product_id) + COALESCE(MAX(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END), 0) AS distinct_keys,
       COUNT(*) - COUNT(DISTINCT product_id) - COALESCE(MAX(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END), 0) AS duplicate_keys
FROM listings
