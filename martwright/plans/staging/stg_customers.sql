-- Customers with cleaned names, email and country code.
WITH titled AS (
    SELECT name, array_to_string(list_transform(
        regexp_extract_all(name, '[\pL\pN]+|[^\pL\pN]+'),
        lambda w: if(regexp_matches(w, '^[\pL\pN]'), upper(w[1]) || lower(w[2:]), w)), '') AS title
    FROM (SELECT first_name AS name FROM raw_customers UNION SELECT last_name FROM raw_customers)
)
SELECT id AS customer_id,
    (SELECT title FROM titled WHERE name = c.first_name) AS first_name,
    (SELECT title FROM titled WHERE name = c.last_name) AS last_name,
    lower(email) AS email, address, city, upper(country_code) AS country_code, created_at,
    updated_at, _synced_at AS synced_at
FROM raw_customers c
