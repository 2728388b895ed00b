-- The order fact after runs on days 30, 60 and 63.
WITH seen AS (
    SELECT * FROM order_syncs JOIN (VALUES (30), (60), (63)) runs(day) ON _batch_day <= day
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY sync_id DESC) = 1
),
sold AS (
    FROM raw_order_items WHERE product_id IN (SELECT id FROM raw_products)
),
builds AS (
    SELECT day, id, customer_id, lower(status) AS status, ordered_at, updated_at,
        (SELECT coalesce(sum(quantity::HUGEINT * unit_price_cents), 0)::DECIMAL(36,0) * 0.01
            FROM sold i WHERE i.order_id = o.id AND i._batch_day <= day) AS revenue,
        (SELECT coalesce(sum(quantity), 0)::BIGINT
            FROM sold i WHERE i.order_id = o.id AND i._batch_day <= day) AS units,
        (SELECT coalesce(sum(amount_cents), 0)::DECIMAL(36,0) * 0.01
            FROM raw_payments p WHERE p.order_id = o.id AND p._batch_day <= day) AS paid
    FROM seen o
),
after_30 AS (
    FROM builds WHERE day = 30
),
after_60 AS (
    SELECT * FROM (
        FROM after_30
        UNION ALL
        FROM builds WHERE day = 60
            AND updated_at > (SELECT coalesce(max(updated_at), '1900-01-01') FROM after_30))
    QUALIFY day = max(day) OVER (PARTITION BY id)
),
after_63 AS (
    SELECT * FROM (
        FROM after_60
        UNION ALL
        FROM builds WHERE day = 63
            AND updated_at > (SELECT coalesce(max(updated_at), '1900-01-01') FROM after_60))
    QUALIFY day = max(day) OVER (PARTITION BY id)
)
SELECT id AS order_id, customer_id, status, ordered_at, updated_at,
    revenue AS order_revenue, units AS item_count, paid AS amount_paid
FROM after_63
