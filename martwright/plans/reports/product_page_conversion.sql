-- Each product's page activity beside its orders.
WITH baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM raw_order_items i
    JOIN raw_orders o ON o.id = i.order_id
    JOIN raw_products p ON p.id = i.product_id
    WHERE lower(status) <> 'cancelled'
),
pages AS (
    SELECT *, split_part(split_part(page, '?', 1), '/', 3) AS product
    FROM raw_events WHERE starts_with(page, '/products/')
),
interest AS (
    SELECT p.id AS product_id, count(*) FILTER (event_type = 'page_view') AS views,
        count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
        count(DISTINCT customer_id) FILTER (event_type = 'page_view') AS viewers,
        (SELECT count(*) FROM baskets b WHERE b.product_id = p.id) AS orders_count
    FROM raw_products p LEFT JOIN pages ON product = p.id::TEXT GROUP BY p.id
)
SELECT *, orders_count / nullif(views, 0) AS orders_per_view FROM interest
