-- The raw customers after loading through day 30, then through day 63.
WITH images AS (
    SELECT * EXCLUDE (_deleted) FROM customer_syncs WHERE NOT _deleted AND _batch_day >= 1
),
first_30 AS (
    SELECT * EXCLUDE (sync_id) FROM images WHERE _batch_day <= 30
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sync_id) = 1
),
last_30 AS (
    SELECT * FROM images WHERE _batch_day <= 30
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sync_id DESC) = 1
),
after_30 AS (
    SELECT s.* REPLACE (l.address AS address, l.city AS city,
        if((s.address, s.city) IS DISTINCT FROM (l.address, l.city), l.updated_at, s.updated_at)
            AS updated_at,
        if((s.address, s.city) IS DISTINCT FROM (l.address, l.city), l._synced_at, s._synced_at)
            AS _synced_at)
    FROM first_30 s
    JOIN last_30 l ON l.id = s.id
),
first_63 AS (
    SELECT * EXCLUDE (sync_id) FROM images WHERE _batch_day <= 63
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sync_id) = 1
),
last_63 AS (
    SELECT * FROM images WHERE _batch_day <= 63
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sync_id DESC) = 1
),
after_63 AS (
    SELECT s.* REPLACE (l.address AS address, l.city AS city,
        if((s.address, s.city) IS DISTINCT FROM (l.address, l.city), l.updated_at, s.updated_at)
            AS updated_at,
        if((s.address, s.city) IS DISTINCT FROM (l.address, l.city), l._synced_at, s._synced_at)
            AS _synced_at)
    FROM (FROM after_30 UNION ALL FROM first_63 ANTI JOIN after_30 USING (id)) s
    JOIN last_63 l ON l.id = s.id
)
FROM after_63
