-- The raw customers at their last delivered home.
WITH delivered AS (
    SELECT * FROM customer_syncs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sync_id DESC) = 1
),
moved AS (
    SELECT c.* REPLACE (d.address AS address, d.city AS city, d.updated_at AS updated_at,
        TIMESTAMPTZ '2026-09-02 00:00:00+00' AS _synced_at)
    FROM raw_customers c JOIN delivered d ON d.id = c.id AND NOT d._deleted
    WHERE d.address IS DISTINCT FROM c.address OR d.city IS DISTINCT FROM c.city
)
FROM moved UNION ALL FROM raw_customers ANTI JOIN moved USING (id)
