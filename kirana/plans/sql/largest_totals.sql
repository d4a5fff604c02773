-- Ten cleaned listings with the largest sale totals, ties to the lower row.
WITH med AS (
  SELECT QUANTILE_CONT(product_id::DOUBLE, 0.5) AS product_id,
         QUANTILE_CONT(discount, 0.5) FILTER (WHERE NOT isnan(discount)) AS discount,
         QUANTILE_CONT(rating, 0.5) FILTER (WHERE NOT isnan(rating)) AS rating,
         QUANTILE_CONT(ratings_count::DOUBLE, 0.5) AS ratings_count
  FROM listings),
filled AS (
  SELECT l.row_no,
         COALESCE(l.product_id::DOUBLE, med.product_id) AS product_id,
         COALESCE(l.title, 'Unknown') AS title,
         COALESCE(l.category, 'Unknown') AS category,
         COALESCE(l.initial_price, 'Unknown') AS initial_text,
         CASE WHEN l.discount IS NULL OR isnan(l.discount) THEN med.discount ELSE l.discount END AS discount,
         COALESCE(l.final_price, 'Unknown') AS final_price,
         CASE WHEN l.rating IS NULL OR isnan(l.rating) THEN med.rating ELSE l.rating END AS rating,
         COALESCE(l.ratings_count::DOUBLE, med.ratings_count) AS ratings_count,
         COALESCE(l.brand, 'Unknown') AS brand,
         COALESCE(l.seller, 'Unknown') AS seller,
         COALESCE(l.url, 'Unknown') AS url
  FROM listings l CROSS JOIN med),
coerced AS (
  SELECT *, COALESCE(CASE WHEN regexp_full_match(regexp_replace(initial_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                                                 '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          THEN TRY_CAST(regexp_replace(initial_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END,
                     0.0) AS initial_price,
         regexp_replace(final_price, '[₹$,"\s\p{Z}\x{85}]', '', 'g') AS price_text
  FROM filled),
firsts AS (
  SELECT * FROM coerced QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY row_no) = 1),
cleaned AS (
  SELECT row_no, product_id, title, category, initial_price, discount, final_price, rating,
         ratings_count, brand, seller, url,
         COALESCE(CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(price_text AS DOUBLE) END, initial_price) AS final_price_clean,
         CAST(('0x' || substr(md5('42:' || CAST(CAST(product_id AS DECIMAL(20,1)) AS VARCHAR)), 1, 8))::BIGINT % 5 + 1 AS INTEGER) AS quantity
  FROM firsts)
SELECT row_no, title, category, final_price_clean, quantity, final_price_clean * quantity AS total_amount
FROM cleaned ORDER BY total_amount DESC NULLS LAST, row_no LIMIT 10
