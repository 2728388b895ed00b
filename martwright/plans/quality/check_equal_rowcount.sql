-- Row counts of datasets that should match.
WITH sizes(name, n) AS (
    SELECT 'raw_orders', count(*) FROM raw_orders
    UNION ALL
    SELECT 'raw_payments', count(*) FROM raw_payments
    UNION ALL
    SELECT 'raw_order_items', count(*) FROM raw_order_items
    UNION ALL
    SELECT 'raw_events', count(*) FROM raw_events
    UNION ALL
    SELECT 'fct_orders', count(*) FROM raw_orders
    UNION ALL
    SELECT 'fct_order_items', count(*) FROM raw_order_items
    WHERE order_id IN (SELECT id FROM raw_orders) AND product_id IN (SELECT id FROM raw_products)
    UNION ALL
    SELECT 'fct_events', count(*) FROM raw_events
    WHERE event_ts >= '2026-07-01' AND event_ts < '2026-08-30'
),
pairs(left_name, right_name) AS (
    VALUES ('raw_orders', 'fct_orders'), ('raw_orders', 'raw_payments'),
        ('raw_order_items', 'fct_order_items'), ('raw_events', 'fct_events')
)
SELECT pairs.*, l.n AS left_rows, r.n AS right_rows, l.n - r.n AS difference, l.n = r.n AS passed
FROM pairs JOIN sizes l ON l.name = left_name JOIN sizes r ON r.name = right_name
