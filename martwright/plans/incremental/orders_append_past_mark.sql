-- Orders, plus every image changed after the latest of them.
SELECT id, customer_id, status, ordered_at, updated_at FROM raw_orders
UNION ALL
SELECT id, customer_id, status, ordered_at, updated_at FROM order_syncs
WHERE updated_at > (SELECT coalesce(max(updated_at), '1900-01-01') FROM raw_orders)
