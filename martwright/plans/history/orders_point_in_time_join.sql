-- Each order with the customer version valid when it was placed.
WITH images AS (
    FROM customer_syncs WHERE NOT _deleted AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY sync_id DESC) = 1
),
versions AS (
    SELECT *, updated_at AS valid_from,
        lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
    FROM images
)
SELECT o.id AS order_id, customer_id, ordered_at, address, city, country_code, valid_from, valid_to
FROM raw_orders o
LEFT JOIN versions v ON v.id = o.customer_id
    AND v.valid_from <= ordered_at AND coalesce(v.valid_to > ordered_at, true)
