-- Orders with a lower-case status.
SELECT id AS order_id, customer_id, lower(status) AS status, ordered_at, updated_at,
    _synced_at AS synced_at
FROM raw_orders
