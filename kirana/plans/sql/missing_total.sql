-- Null cells of the listings, row_no left out.
SELECT COALESCE(SUM((product_id IS NULL)::BIGINT + (title IS NULL)::BIGINT + (category IS NULL)::BIGINT
           + (initial_price IS NULL)::BIGINT + (discount IS NULL)::BIGINT + (final_price IS NULL)::BIGINT
           + (rating IS NULL)::BIGINT + (ratings_count IS NULL)::BIGINT + (brand IS NULL)::BIGINT
           + (seller IS NULL)::BIGINT + (url IS NULL)::BIGINT), 0)::BIGINT AS missing_cells
FROM listings
