-- Daily revenue after nightly runs on days 58, 59 and 60.
WITH seen AS (
    SELECT * FROM order_syncs JOIN (VALUES (58), (59), (60)) runs(day) ON _batch_day <= day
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
after_58 AS (
    FROM builds WHERE day = 58
),
after_59 AS (
    SELECT * FROM (
        FROM after_58
        UNION ALL
        FROM builds WHERE day = 59
            AND updated_at > (SELECT coalesce(max(updated_at), '1900-01-01') FROM after_58))
    QUALIFY day = max(day) OVER (PARTITION BY id)
),
after_60 AS (
    SELECT * FROM (
        FROM after_59
        UNION ALL
        FROM builds WHERE day = 60
            AND updated_at > (SELECT coalesce(max(updated_at), '1900-01-01') FROM after_59))
    QUALIFY day = max(day) OVER (PARTITION BY id)
)
SELECT ordered_at::DATE AS order_date, count(*) AS orders_count, sum(revenue) AS revenue,
    sum(paid) AS amount_paid, sum(units)::BIGINT AS items_sold
FROM after_60 WHERE lower(status) <> 'cancelled' GROUP BY ALL
