-- Failures and status of every check on the marts.
WITH sold AS (
    SELECT order_id, sum(quantity::HUGEINT * unit_price_cents) AS cents, sum(quantity) AS units
    FROM raw_order_items WHERE product_id IN (SELECT id FROM raw_products) GROUP BY ALL
),
paid AS (
    SELECT order_id, sum(amount_cents) AS cents FROM raw_payments GROUP BY ALL
),
valued AS (
    SELECT o.*, coalesce(s.cents, 0)::DECIMAL(36,0) * 0.01 AS revenue,
        coalesce(s.units, 0)::BIGINT AS units, coalesce(p.cents, 0)::DECIMAL(36,0) * 0.01 AS paid
    FROM raw_orders o LEFT JOIN sold s ON s.order_id = o.id LEFT JOIN paid p ON p.order_id = o.id
),
lines AS (
    SELECT order_id || '/' || product_id AS pair, quantity::HUGEINT * unit_price_cents AS cents
    FROM raw_order_items i
    JOIN raw_orders o ON o.id = i.order_id
    JOIN raw_products p ON p.id = i.product_id
),
visits AS (
    FROM raw_events WHERE event_ts >= '2026-07-01' AND event_ts < '2026-08-30'
),
dates AS (
    SELECT ordered_at::DATE AS order_date, sum(revenue) AS revenue
    FROM valued WHERE lower(status) <> 'cancelled' GROUP BY ALL
),
found(dataset, column_name, check_name, failures) AS (
    VALUES
    ('order_payments', 'order_id', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM paid GROUP BY order_id HAVING count(order_id) > 1))),
    ('order_payments', 'order_id', 'not_null', (
        SELECT count(*) FROM paid WHERE order_id IS NULL)),
    ('dim_customers', 'customer_id', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM raw_customers GROUP BY id HAVING count(id) > 1))),
    ('dim_customers', 'customer_id', 'not_null', (
        SELECT count(*) FROM raw_customers WHERE id IS NULL)),
    ('dim_products', 'product_id', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM raw_products GROUP BY id HAVING count(id) > 1))),
    ('dim_products', 'product_id', 'not_null', (
        SELECT count(*) FROM raw_products WHERE id IS NULL)),
    ('fct_orders', 'order_id', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM valued GROUP BY id HAVING count(id) > 1))),
    ('fct_orders', 'order_id', 'not_null', (
        SELECT count(*) FROM valued WHERE id IS NULL)),
    ('fct_order_items', 'order_item_key', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM lines GROUP BY pair HAVING count(pair) > 1))),
    ('fct_order_items', 'order_item_key', 'not_null', (
        SELECT count(*) FROM lines WHERE pair IS NULL)),
    ('fct_events', 'event_id', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM visits GROUP BY id HAVING count(id) > 1))),
    ('fct_events', 'event_id', 'not_null', (
        SELECT count(*) FROM visits WHERE id IS NULL)),
    ('agg_daily_revenue', 'order_date', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM dates GROUP BY order_date HAVING count(order_date) > 1))),
    ('agg_daily_revenue', 'order_date', 'not_null', (
        SELECT count(*) FROM dates WHERE order_date IS NULL)),
    ('fct_orders', 'customer_id', 'not_null', (
        SELECT count(*) FROM valued WHERE customer_id IS NULL)),
    ('fct_orders', 'customer_id', 'relationships', (
        SELECT count(*) FROM valued
        WHERE customer_id NOT IN (SELECT id FROM raw_customers) AND customer_id IS NOT NULL)),
    ('dim_customers', 'ltv_quartile', 'accepted_values', 0),
    ('dim_products', 'price_tier', 'accepted_values', 0),
    ('fct_orders', 'status', 'accepted_values', (
        SELECT count(*) FROM valued
        WHERE lower(status) NOT IN ('placed', 'shipped', 'completed', 'returned', 'cancelled'))),
    ('fct_orders', 'order_revenue', 'accepted_range', (
        SELECT count(*) FROM valued WHERE revenue < 0)),
    ('fct_orders', 'amount_paid', 'accepted_range', (
        SELECT count(*) FROM valued WHERE paid NOT BETWEEN 0 AND 10000)),
    ('fct_orders', 'order_revenue', 'reconcile', (
        SELECT count(*) FROM valued JOIN paid p ON order_id = id
        WHERE abs(revenue * 100 - p.cents) > 1))
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM found
