-- Listing key columns with the list price read as a number (0 when unreadable), filtered.
WITH k AS (
  SELECT row_no, product_id, title, rating, ratings_count,
         COALESCE(CASE WHEN regexp_full_match(regexp_replace(initial_price, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(regexp_replace(initial_price, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END,
                  0.0) AS initial_price,
         discount, final_price, category
  FROM listings)
SELECT * FROM k WHERE initial_price > 500
