-- The raw orders without unknown statuses or impossible change times.
SELECT * REPLACE (
    if(updated_at < ordered_at, ordered_at, updated_at) AS updated_at,
    if(updated_at < ordered_at, TIMESTAMPTZ '2026-09-02 00:00:00+00', _synced_at) AS _synced_at)
FROM raw_orders
WHERE status IS NULL OR lower(status) IN ('placed', 'shipped', 'completed', 'returned', 'cancelled')
