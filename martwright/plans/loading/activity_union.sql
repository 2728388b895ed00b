-- Orders, payments and events stacked by column name.
SELECT 'raw_orders' AS source_table, * EXCLUDE (_synced_at, _batch_day) FROM raw_orders
UNION ALL BY NAME
SELECT 'raw_payments' AS source_table, * EXCLUDE (_synced_at, _batch_day) FROM raw_payments
UNION ALL BY NAME
SELECT 'raw_events' AS source_table, * EXCLUDE (_synced_at, _batch_day) FROM raw_events
