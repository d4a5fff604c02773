WITH titles AS (
    SELECT product_id, arg_min(title, row_no) AS title FROM listings
    WHERE product_id IS NOT NULL AND title IS NOT NULL GROUP BY product_id),
words AS (SELECT DISTINCT product_id, word FROM (SELECT product_id, unnest(string_split(lower(title), ' ')) AS word FROM titles)
          WHERE word <> ''),
sizes AS (SELECT product_id, count(*) AS n FROM words GROUP BY product_id),
common AS (SELECT a.product_id AS one, b.product_id AS other, count(*) AS n
           FROM words a JOIN words b ON a.word = b.word AND a.product_id <> b.product_id GROUP BY ALL)
SELECT one AS product_id, any_value(title) AS title, count(*) AS lookalikes, min(other) AS first_id
FROM common c JOIN sizes a ON a.product_id = one JOIN sizes b ON b.product_id = other JOIN titles t ON t.product_id = one
WHERE 5 * c.n >= 4 * (a.n + b.n - c.n) GROUP BY one
