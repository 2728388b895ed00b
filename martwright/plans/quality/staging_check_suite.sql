-- Failures and status of every check on the lookups and staging datasets.
WITH found(dataset, column_name, check_name, failures) AS (
    VALUES
    ('country_codes', 'country_code', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM country_codes GROUP BY country_code HAVING count(country_code) > 1))),
    ('country_codes', 'country_code', 'not_null', (
        SELECT count(*) FROM country_codes WHERE country_code IS NULL)),
    ('payment_methods', 'payment_method', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM payment_methods GROUP BY payment_method HAVING count(payment_method) > 1))),
    ('payment_methods', 'payment_method', 'not_null', (
        SELECT count(*) FROM payment_methods WHERE payment_method IS NULL)),
    ('stg_customers', 'customer_id', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM raw_customers GROUP BY id HAVING count(id) > 1))),
    ('stg_customers', 'customer_id', 'not_null', (
        SELECT count(*) FROM raw_customers WHERE id IS NULL)),
    ('stg_products', 'product_id', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM raw_products GROUP BY id HAVING count(id) > 1))),
    ('stg_products', 'product_id', 'not_null', (
        SELECT count(*) FROM raw_products WHERE id IS NULL)),
    ('stg_orders', 'order_id', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM raw_orders GROUP BY id HAVING count(id) > 1))),
    ('stg_orders', 'order_id', 'not_null', (
        SELECT count(*) FROM raw_orders WHERE id IS NULL)),
    ('stg_order_items', 'order_item_id', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM raw_order_items GROUP BY id HAVING count(id) > 1))),
    ('stg_order_items', 'order_item_id', 'not_null', (
        SELECT count(*) FROM raw_order_items WHERE id IS NULL)),
    ('stg_payments', 'payment_id', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM raw_payments GROUP BY id HAVING count(id) > 1))),
    ('stg_payments', 'payment_id', 'not_null', (
        SELECT count(*) FROM raw_payments WHERE id IS NULL)),
    ('stg_events', 'event_id', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM raw_events GROUP BY id HAVING count(id) > 1))),
    ('stg_events', 'event_id', 'not_null', (
        SELECT count(*) FROM raw_events WHERE id IS NULL)),
    ('stg_customers', 'email', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM raw_customers GROUP BY lower(email) HAVING count(lower(email)) > 1))),
    ('stg_customers', 'country_code', 'not_null', (
        SELECT count(*) FROM raw_customers WHERE country_code IS NULL)),
    ('stg_customers', 'country_code', 'relationships', (
        SELECT count(*) FROM raw_customers
        WHERE upper(country_code) NOT IN (SELECT country_code FROM country_codes)
            AND country_code IS NOT NULL)),
    ('stg_payments', 'payment_method', 'not_null', (
        SELECT count(*) FROM raw_payments WHERE payment_method IS NULL)),
    ('stg_payments', 'payment_method', 'relationships', (
        SELECT count(*) FROM raw_payments
        WHERE lower(payment_method) NOT IN (SELECT payment_method FROM payment_methods)
            AND payment_method IS NOT NULL)),
    ('stg_orders', 'customer_id', 'not_null', (
        SELECT count(*) FROM raw_orders WHERE customer_id IS NULL)),
    ('stg_orders', 'customer_id', 'relationships', (
        SELECT count(*) FROM raw_orders
        WHERE customer_id NOT IN (SELECT id FROM raw_customers) AND customer_id IS NOT NULL)),
    ('stg_order_items', 'order_id', 'relationships', (
        SELECT count(*) FROM raw_order_items
        WHERE order_id NOT IN (SELECT id FROM raw_orders) AND order_id IS NOT NULL)),
    ('stg_orders', 'status', 'not_null', (
        SELECT count(*) FROM raw_orders WHERE status IS NULL)),
    ('stg_orders', 'status', 'accepted_values', (
        SELECT count(*) FROM raw_orders
        WHERE lower(status) NOT IN ('placed', 'shipped', 'completed', 'returned', 'cancelled'))),
    ('stg_events', 'event_type', 'accepted_values', (
        SELECT count(*) FROM raw_events
        WHERE event_type NOT IN ('page_view', 'search', 'add_to_cart', 'checkout'))),
    ('stg_products', 'price', 'positive_value', (
        SELECT count(*) FROM raw_products WHERE price_cents <= 0)),
    ('stg_payments', 'amount', 'positive_value', (
        SELECT count(*) FROM raw_payments WHERE amount_cents <= 0)),
    ('stg_order_items', 'quantity', 'positive_value', (
        SELECT count(*) FROM raw_order_items WHERE quantity <= 0))
)
SELECT *, if(failures = 0, 'pass', if(column_name = 'event_type', 'warn', 'fail')) AS status
FROM found
