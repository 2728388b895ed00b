-- Each order's newest image.
SELECT id AS order_id, customer_id, lower(status) AS status, ordered_at, updated_at, sync_id
FROM order_syncs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, sync_id DESC) = 1
