-- Revenue on every date of July and August, with trailing and running sums.
WITH sold AS (
    SELECT order_id, sum(quantity::HUGEINT * unit_price_cents) AS cents, sum(quantity) AS units
    FROM raw_order_items WHERE product_id IN (SELECT id FROM raw_products) GROUP BY ALL
),
valued AS (
    SELECT o.*, coalesce(s.cents, 0)::DECIMAL(36,0) * 0.01 AS revenue
    FROM raw_orders o LEFT JOIN sold s ON s.order_id = o.id
),
calendar AS (
    SELECT DATE '2026-07-01' + range::INT AS order_date FROM range(62)
),
daily AS (
    SELECT order_date, count(id) AS orders_count, coalesce(sum(revenue), 0) AS revenue
    FROM calendar LEFT JOIN valued ON ordered_at::DATE = order_date AND lower(status) <> 'cancelled'
    GROUP BY order_date
)
SELECT *, sum(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS revenue_7d,
    sum(revenue) OVER (ORDER BY order_date) AS revenue_to_date
FROM daily
