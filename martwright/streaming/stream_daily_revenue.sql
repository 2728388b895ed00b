-- Daily revenue of the orders' newest images.
WITH sold AS (
    SELECT order_id, sum(quantity::HUGEINT * unit_price_cents) AS cents, sum(quantity) AS units
    FROM raw_order_items WHERE product_id IN (SELECT id FROM raw_products) GROUP BY ALL
),
newest AS (
    FROM order_syncs
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, sync_id DESC) = 1
)
SELECT ordered_at::DATE AS order_date, count(*) AS orders_count,
    coalesce(sum(cents), 0)::DECIMAL(36,0) * 0.01 AS revenue,
    coalesce(sum(units), 0)::BIGINT AS items_sold
FROM newest LEFT JOIN sold ON order_id = id
WHERE lower(status) <> 'cancelled' GROUP BY 1
