-- Rows whose parent or lookup code is missing.
SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, id AS row_id,
    customer_id::TEXT AS missing_value
FROM raw_orders ANTI JOIN raw_customers p ON p.id = customer_id WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'raw_order_items', 'order_id', id, order_id::TEXT
FROM raw_order_items ANTI JOIN raw_orders p ON p.id = order_id WHERE order_id IS NOT NULL
UNION ALL
SELECT 'raw_customers', 'country_code', id, upper(country_code)
FROM raw_customers c ANTI JOIN country_codes p ON p.country_code = upper(c.country_code)
WHERE country_code IS NOT NULL
UNION ALL
SELECT 'raw_payments', 'payment_method', id, lower(payment_method)
FROM raw_payments c ANTI JOIN payment_methods p ON p.payment_method = lower(c.payment_method)
WHERE payment_method IS NOT NULL
