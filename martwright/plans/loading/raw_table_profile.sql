-- Size, load days and incomplete rows of each raw table.
WITH widths(table_name, column_count) AS (
    SELECT 'raw_customers', count(*)::INT FROM (DESCRIBE raw_customers)
    UNION ALL
    SELECT 'raw_products', count(*)::INT FROM (DESCRIBE raw_products)
    UNION ALL
    SELECT 'raw_orders', count(*)::INT FROM (DESCRIBE raw_orders)
    UNION ALL
    SELECT 'raw_order_items', count(*)::INT FROM (DESCRIBE raw_order_items)
    UNION ALL
    SELECT 'raw_payments', count(*)::INT FROM (DESCRIBE raw_payments)
    UNION ALL
    SELECT 'raw_events', count(*)::INT FROM (DESCRIBE raw_events)
),
everything(table_name, day, synced, incomplete) AS (
    SELECT 'raw_customers', _batch_day::INT, _synced_at::TIMESTAMPTZ,
        list_count([*COLUMNS(*)]) < len([*COLUMNS(*)])
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_customers)
    UNION ALL
    SELECT 'raw_products', _batch_day::INT, _synced_at::TIMESTAMPTZ,
        list_count([*COLUMNS(*)]) < len([*COLUMNS(*)])
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_products)
    UNION ALL
    SELECT 'raw_orders', _batch_day::INT, _synced_at::TIMESTAMPTZ,
        list_count([*COLUMNS(*)]) < len([*COLUMNS(*)])
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_orders)
    UNION ALL
    SELECT 'raw_order_items', _batch_day::INT, _synced_at::TIMESTAMPTZ,
        list_count([*COLUMNS(*)]) < len([*COLUMNS(*)])
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_order_items)
    UNION ALL
    SELECT 'raw_payments', _batch_day::INT, _synced_at::TIMESTAMPTZ,
        list_count([*COLUMNS(*)]) < len([*COLUMNS(*)])
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_payments)
    UNION ALL
    SELECT 'raw_events', _batch_day::INT, _synced_at::TIMESTAMPTZ,
        list_count([*COLUMNS(*)]) < len([*COLUMNS(*)])
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_events)
)
SELECT table_name, count(day) AS row_count, column_count, count(DISTINCT day) AS batch_days,
    min(day) AS first_batch_day, max(day) AS last_batch_day, max(synced) AS last_synced_at,
    count(*) FILTER (incomplete) AS rows_with_nulls
FROM widths LEFT JOIN everything USING (table_name) GROUP BY ALL
