-- Buyers who joined in 2024.
SELECT * FROM buyers WHERE join_date >= DATE '2024-01-01' AND join_date < DATE '2025-01-01'
