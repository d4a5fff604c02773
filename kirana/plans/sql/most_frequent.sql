-- Twenty most common categories.
SELECT category, COUNT(*) AS row_count,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, category) AS INTEGER) AS rank
FROM listings WHERE category IS NOT NULL GROUP BY category
QUALIFY rank <= 20
