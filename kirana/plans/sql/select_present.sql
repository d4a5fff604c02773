-- Listing key columns that exist, row_no first.
SELECT row_no, product_id, title, rating, ratings_count, initial_price, discount, final_price, category
FROM listings
