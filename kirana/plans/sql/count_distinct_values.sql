-- Distinct non-null categories.
SELECT COUNT(DISTINCT category) AS distinct_values FROM listings
