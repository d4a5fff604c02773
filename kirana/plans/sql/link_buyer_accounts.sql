WITH RECURSIVE told AS (
    SELECT customer_id, nullif(lower(trim(email)), '') AS email, nullif(lower(trim(first_name)), '') AS first_name,
           nullif(lower(trim(last_name)), '') AS last_name, nullif(lower(trim(city)), '') AS city FROM buyers),
links AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM told a JOIN told b ON a.email = b.email
    UNION SELECT a.customer_id, b.customer_id FROM told a
    JOIN told b ON a.first_name = b.first_name AND a.last_name = b.last_name AND a.city = b.city),
reached AS (
    SELECT customer_id AS a, customer_id AS b FROM buyers
    UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
people AS (SELECT a AS customer_id, min(b) AS person_id FROM reached GROUP BY a)
SELECT customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS accounts FROM people
