-- Live orders and their amounts per date.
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
)
SELECT ordered_at::DATE AS order_date, count(*) AS orders_count, sum(revenue) AS revenue,
    sum(paid) AS amount_paid, sum(units)::BIGINT AS items_sold
FROM valued WHERE lower(status) <> 'cancelled' GROUP BY ALL
