-- The load days up to 63 that each daily table lacks.
WITH days AS (
    SELECT range::INT AS _batch_day FROM range(1, 64)
),
missing(table_name, batch_day) AS (
    SELECT 'raw_customers', _batch_day FROM days ANTI JOIN raw_customers USING (_batch_day)
    UNION ALL
    SELECT 'raw_orders', _batch_day FROM days ANTI JOIN raw_orders USING (_batch_day)
    UNION ALL
    SELECT 'raw_order_items', _batch_day FROM days ANTI JOIN raw_order_items USING (_batch_day)
    UNION ALL
    SELECT 'raw_payments', _batch_day FROM days ANTI JOIN raw_payments USING (_batch_day)
    UNION ALL
    SELECT 'raw_events', _batch_day FROM days ANTI JOIN raw_events USING (_batch_day)
)
SELECT *, DATE '2026-06-30' + batch_day AS business_date,
    batch_day = min(batch_day) OVER (PARTITION BY table_name) AS can_load
FROM missing
