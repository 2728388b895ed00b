-- Each source's age and status at three moments.
WITH newest(table_name, max_loaded_at) AS (
    SELECT 'raw_customers', max(_synced_at) FROM raw_customers
    UNION ALL
    SELECT 'raw_orders', max(_synced_at) FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', max(_synced_at) FROM raw_order_items
    UNION ALL
    SELECT 'raw_payments', max(_synced_at) FROM raw_payments
    UNION ALL
    SELECT 'raw_events', max(_synced_at) FROM raw_events
),
clocked AS (
    SELECT table_name, unnest(['2026-08-30 23:00:00+00', '2026-09-01 23:00:00+00',
        '2026-09-02 12:00:00+00'])::TIMESTAMPTZ AS checked_at, max_loaded_at
    FROM newest
),
aged AS (
    SELECT *, floor((epoch_us(checked_at) - epoch_us(max_loaded_at)) / 1e6)::BIGINT AS age_seconds
    FROM clocked
)
SELECT *,
    CASE WHEN age_seconds <= 24 * 3600 THEN 'pass'
        WHEN age_seconds <= 72 * 3600 OR table_name NOT IN ('raw_orders', 'raw_events') THEN 'warn'
        ELSE 'error' END AS status
FROM aged
