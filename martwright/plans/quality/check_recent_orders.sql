-- The first hundred recent orders of unknown status.
SELECT id AS order_id, lower(status) AS status, ordered_at
FROM raw_orders
WHERE ordered_at > '2026-07-30'
    AND lower(status) NOT IN ('placed', 'shipped', 'completed', 'returned', 'cancelled')
ORDER BY id LIMIT 100
