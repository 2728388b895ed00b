-- Customers with the newly delivered addresses merged in.
WITH delta AS (
    SELECT * FROM customer_syncs WHERE _batch_day > 60 AND NOT _deleted
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sync_id DESC) = 1
)
SELECT id, first_name, last_name, email, address, city, country_code, created_at, updated_at
FROM raw_customers ANTI JOIN delta USING (id)
UNION ALL
SELECT id, c.first_name, c.last_name, c.email, d.address, d.city, d.country_code, c.created_at,
    d.updated_at
FROM delta d LEFT JOIN raw_customers c USING (id)
