-- Rows that only the raw orders, or only the feed's last images, have.
WITH actual AS (
    SELECT id, customer_id, status, ordered_at, updated_at FROM raw_orders
),
expected AS (
    SELECT id, customer_id, status, ordered_at, updated_at FROM order_syncs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sync_id DESC) = 1
)
SELECT 'actual' AS side, * FROM (FROM actual EXCEPT FROM expected)
UNION ALL
SELECT 'expected', * FROM (FROM expected EXCEPT FROM actual)
