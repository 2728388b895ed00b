-- Orders with the newly delivered ones replaced whole.
WITH delta AS (
    SELECT * FROM order_syncs WHERE _batch_day > 60
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sync_id DESC) = 1
)
SELECT id, customer_id, status, ordered_at, updated_at FROM raw_orders ANTI JOIN delta USING (id)
UNION ALL
SELECT id, customer_id, status, ordered_at, updated_at FROM delta
