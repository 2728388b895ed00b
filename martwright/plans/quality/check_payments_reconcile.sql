-- Paid orders that are off by more than a cent.
WITH sold AS (
    SELECT order_id, sum(quantity::HUGEINT * unit_price_cents) AS cents, sum(quantity) AS units
    FROM raw_order_items WHERE product_id IN (SELECT id FROM raw_products) GROUP BY ALL
),
valued AS (
    SELECT o.*, coalesce(s.cents, 0)::DECIMAL(36,0) * 0.01 AS revenue
    FROM raw_orders o LEFT JOIN sold s ON s.order_id = o.id
),
paid AS (
    SELECT order_id, sum(amount_cents) AS cents FROM raw_payments GROUP BY ALL
)
SELECT order_id, revenue AS order_revenue, cents::DECIMAL(36,0) * 0.01 AS amount_paid
FROM valued JOIN paid ON order_id = id
WHERE abs(revenue * 100 - cents) > 1
