-- Emails that several customers hold.
SELECT lower(email) AS email, count(*) AS occurrences
FROM raw_customers WHERE email IS NOT NULL GROUP BY ALL HAVING count(*) > 1
