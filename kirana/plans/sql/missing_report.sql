SELECT column_name, missing_count, round_even(100.0::DOUBLE * missing_count / total, 2) AS missing_pct FROM (
SELECT 'product_id' AS column_name, count(*) FILTER (product_id IS NULL) AS missing_count, count(*) AS total FROM listings
  UNION ALL SELECT 'title' AS column_name, count(*) FILTER (title IS NULL) AS missing_count, count(*) AS total FROM listings
  UNION ALL SELECT 'category' AS column_name, count(*) FILTER (category IS NULL) AS missing_count, count(*) AS total FROM listings
  UNION ALL SELECT 'initial_price' AS column_name, count(*) FILTER (initial_price IS NULL) AS missing_count, count(*) AS total FROM listings
  UNION ALL SELECT 'discount' AS column_name, count(*) FILTER (discount IS NULL OR isnan(discount)) AS missing_count, count(*) AS total FROM listings
  UNION ALL SELECT 'final_price' AS column_name, count(*) FILTER (final_price IS NULL) AS missing_count, count(*) AS total FROM listings
  UNION ALL SELECT 'rating' AS column_name, count(*) FILTER (rating IS NULL OR isnan(rating)) AS missing_count, count(*) AS total FROM listings
  UNION ALL SELECT 'ratings_count' AS column_name, count(*) FILTER (ratings_count IS NULL) AS missing_count, count(*) AS total FROM listings
  UNION ALL SELECT 'brand' AS column_name, count(*) FILTER (brand IS NULL) AS missing_count, count(*) AS total FROM listings
  UNION ALL SELECT 'seller' AS column_name, count(*) FILTER (seller IS NULL) AS missing_count, count(*) AS total FROM listings
  UNION ALL SELECT 'url' AS column_name, count(*) FILTER (url IS NULL) AS missing_count, count(*) AS total FROM listings)
WHERE missing_count > 0
