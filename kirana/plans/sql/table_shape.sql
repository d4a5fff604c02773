-- Rows and columns (row_no left out) of the listings.
SELECT COUNT(*) AS row_count, 11 AS column_count FROM listings
