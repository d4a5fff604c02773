-- Emails on more than one buyer row.
SELECT email, COUNT(*) AS cnt FROM buyers GROUP BY email HAVING COUNT(*) > 1
