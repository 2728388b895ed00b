-- The customer versions valid at noon on 2026-08-01.
WITH images AS (
    FROM customer_syncs WHERE NOT _deleted AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY sync_id DESC) = 1
),
versions AS (
    SELECT *, updated_at AS valid_from,
        lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
    FROM images
)
SELECT id, first_name, last_name, email, address, city, country_code, valid_from, valid_to,
    valid_to IS NOT NULL AS later_superseded
FROM versions
WHERE valid_from <= '2026-08-01 12:00' AND coalesce(valid_to > '2026-08-01 12:00', true)
