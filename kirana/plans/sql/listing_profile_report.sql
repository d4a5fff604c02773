-- Per-column profile of the listings.
WITH cols(column_name, position, data_type) AS (VALUES
  ('product_id', 1, 'bigint'), ('title', 2, 'string'), ('category', 3, 'string'),
  ('initial_price', 4, 'string'), ('discount', 5, 'double'), ('final_price', 6, 'string'),
  ('rating', 7, 'double'), ('ratings_count', 8, 'bigint'), ('brand', 9, 'string'),
  ('seller', 10, 'string'), ('url', 11, 'string')),
n AS (SELECT COUNT(*) AS rows FROM listings),
present AS (
  UNPIVOT (SELECT product_id::VARCHAR AS product_id, title, category, initial_price,
                  discount::VARCHAR AS discount, final_price, rating::VARCHAR AS rating,
                  ratings_count::VARCHAR AS ratings_count, brand, seller, url FROM listings)
  ON COLUMNS(*) INTO NAME column_name VALUE v),
nn AS (SELECT column_name, COUNT(*) AS non_null FROM present GROUP BY column_name),
nums AS (
  UNPIVOT (SELECT product_id::DOUBLE AS product_id, discount, rating, ratings_count::DOUBLE AS ratings_count
           FROM listings)
  ON COLUMNS(*) INTO NAME column_name VALUE v),
stats AS (
  SELECT column_name, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
         QUANTILE_CONT(v, 0.25) AS q1, QUANTILE_CONT(v, 0.5) AS median, QUANTILE_CONT(v, 0.75) AS q3,
         MAX(v) AS max
  FROM nums WHERE NOT isnan(v) GROUP BY column_name)
SELECT c.column_name, c.position, c.data_type, COALESCE(nn.non_null, 0) AS non_null,
       n.rows - COALESCE(nn.non_null, 0) AS nulls,
       CASE WHEN n.rows > 0 THEN ROUND_EVEN(100.0 * (n.rows - COALESCE(nn.non_null, 0)) / n.rows, 2) END AS null_pct,
       s.mean, s.std, s.min, s.q1, s.median, s.q3, s.max
FROM cols c CROSS JOIN n LEFT JOIN nn USING (column_name) LEFT JOIN stats s USING (column_name)
