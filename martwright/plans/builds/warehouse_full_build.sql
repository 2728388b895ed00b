-- Rows and control total of each mart.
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
)
SELECT 'dim_products' AS dataset, count(*) AS row_count,
    coalesce(sum(price_cents), 0)::DECIMAL(36,0) * 0.01 AS total
FROM raw_products
UNION ALL
SELECT 'dim_customers', (SELECT count(*) FROM raw_customers), coalesce(sum(paid), 0)
FROM valued
WHERE lower(status) NOT IN ('cancelled', 'returned')
    AND customer_id IN (SELECT id FROM raw_customers)
UNION ALL
SELECT 'order_payments', count(*), coalesce(sum(cents), 0)::DECIMAL(36,0) * 0.01 FROM paid
UNION ALL
SELECT 'fct_order_items', count(*), coalesce(sum(cents), 0)::DECIMAL(36,0) * 0.01 FROM lines
UNION ALL
SELECT 'fct_orders', count(*), coalesce(sum(paid), 0) FROM valued
UNION ALL
SELECT 'fct_events', count(*), NULL FROM visits
UNION ALL
SELECT 'agg_daily_revenue', count(*), coalesce(sum(revenue), 0) FROM dates
