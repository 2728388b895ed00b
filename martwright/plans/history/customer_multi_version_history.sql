-- All versions of the customers who have several.
WITH images AS (
    FROM customer_syncs WHERE NOT _deleted AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY sync_id DESC) = 1
),
versions AS (
    SELECT *, updated_at AS valid_from,
        lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
    FROM images
)
SELECT id, city, address, valid_from, valid_to
FROM versions QUALIFY count(*) OVER (PARTITION BY id) > 1
