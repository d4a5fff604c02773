-- Pairs of products in at least five baskets, with their lift over chance.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT product_id, COUNT(*) AS baskets FROM b GROUP BY ALL),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS baskets_both
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL HAVING COUNT(*) >= 5)
SELECT product_a, product_b, pa.product_name AS name_a, pb.product_name AS name_b, na.baskets AS baskets_a,
       nb.baskets AS baskets_b, baskets_both,
       baskets_both * (SELECT COUNT(DISTINCT order_id) FROM b)::DOUBLE / (na.baskets::DOUBLE * nb.baskets) AS lift
FROM pairs JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
JOIN products pa ON pa.product_id = product_a JOIN products pb ON pb.product_id = product_b
