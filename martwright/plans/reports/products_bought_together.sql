-- Products that share at least two baskets.
WITH baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM raw_order_items i
    JOIN raw_orders o ON o.id = i.order_id
    JOIN raw_products p ON p.id = i.product_id
    WHERE lower(status) <> 'cancelled'
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM baskets
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
    a.n AS baskets_a, b.n AS baskets_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
