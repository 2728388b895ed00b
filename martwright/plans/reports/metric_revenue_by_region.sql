-- Orders and revenue by region, per day, week and month.
WITH sold AS (
    SELECT order_id, sum(quantity::HUGEINT * unit_price_cents) AS cents, sum(quantity) AS units
    FROM raw_order_items WHERE product_id IN (SELECT id FROM raw_products) GROUP BY ALL
),
valued AS (
    SELECT o.*, coalesce(s.cents, 0)::DECIMAL(36,0) * 0.01 AS revenue
    FROM raw_orders o LEFT JOIN sold s ON s.order_id = o.id
),
placed AS (
    SELECT unnest(['day', 'week', 'month']) AS grain, ordered_at, region, revenue
    FROM valued
    LEFT JOIN raw_customers c ON c.id = customer_id
    LEFT JOIN country_codes k ON k.country_code = upper(c.country_code)
)
SELECT grain, date_trunc(grain, ordered_at)::DATE AS period_start, region,
    count(*) AS orders_count, sum(revenue) AS revenue
FROM placed GROUP BY ALL
