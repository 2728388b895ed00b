-- The raw orders after loading through day 30, then through day 63.
WITH first_30 AS (
    SELECT * EXCLUDE (sync_id) FROM order_syncs WHERE _batch_day BETWEEN 1 AND 30
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sync_id) = 1
),
last_30 AS (
    SELECT * FROM order_syncs WHERE _batch_day BETWEEN 1 AND 30
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sync_id DESC) = 1
),
after_30 AS (
    SELECT id, s.customer_id, l.status, s.ordered_at,
        if(s.status IS DISTINCT FROM l.status, l.updated_at, s.updated_at) AS updated_at,
        if(s.status IS DISTINCT FROM l.status, l._synced_at, s._synced_at) AS _synced_at,
        s._batch_day
    FROM first_30 s
    JOIN last_30 l USING (id)
),
first_63 AS (
    SELECT * EXCLUDE (sync_id) FROM order_syncs WHERE _batch_day BETWEEN 1 AND 63
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sync_id) = 1
),
last_63 AS (
    SELECT * FROM order_syncs WHERE _batch_day BETWEEN 1 AND 63
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sync_id DESC) = 1
),
after_63 AS (
    SELECT id, s.customer_id, l.status, s.ordered_at,
        if(s.status IS DISTINCT FROM l.status, l.updated_at, s.updated_at) AS updated_at,
        if(s.status IS DISTINCT FROM l.status, l._synced_at, s._synced_at) AS _synced_at,
        s._batch_day
    FROM (FROM after_30 UNION ALL FROM first_63 ANTI JOIN after_30 USING (id)) s
    JOIN last_63 l USING (id)
)
FROM after_63
