-- The raw orders with day 30 as it was first delivered.
WITH kept AS (
    FROM raw_orders WHERE _batch_day <> 30
),
firsts AS (
    FROM order_syncs QUALIFY row_number() OVER (PARTITION BY id ORDER BY sync_id) = 1
)
FROM kept
UNION ALL
SELECT id, customer_id, status, ordered_at, updated_at, TIMESTAMPTZ '2026-09-02 00:00:00+00', 30
FROM firsts ANTI JOIN kept USING (id) WHERE _batch_day = 30
