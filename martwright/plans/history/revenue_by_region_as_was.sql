-- Daily revenue by the customers' region then and now.
WITH images AS (
    FROM customer_syncs WHERE NOT _deleted AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY sync_id DESC) = 1
),
versions AS (
    SELECT *, updated_at AS valid_from,
        lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
    FROM images
),
sold AS (
    SELECT order_id, sum(quantity::HUGEINT * unit_price_cents) AS cents, sum(quantity) AS units
    FROM raw_order_items WHERE product_id IN (SELECT id FROM raw_products) GROUP BY ALL
),
valued AS (
    SELECT o.*, coalesce(s.cents, 0)::DECIMAL(36,0) * 0.01 AS revenue
    FROM raw_orders o LEFT JOIN sold s ON s.order_id = o.id
),
placed AS (
    SELECT id, valid_from, valid_to, region
    FROM versions v LEFT JOIN country_codes k ON k.country_code = upper(v.country_code)
),
counted AS (
    FROM valued WHERE lower(status) <> 'cancelled' AND ordered_at IS NOT NULL
),
assigned AS (
    SELECT ordered_at, region, revenue AS as_was, 0 AS as_is
    FROM counted o LEFT JOIN placed v ON v.id = o.customer_id
        AND v.valid_from <= ordered_at AND coalesce(v.valid_to > ordered_at, true)
    UNION ALL
    SELECT ordered_at, region, 0, revenue
    FROM counted o LEFT JOIN placed v ON v.id = o.customer_id AND v.valid_to IS NULL
)
SELECT ordered_at::DATE AS order_date, region,
    sum(as_was) AS revenue_then, sum(as_is) AS revenue_now
FROM assigned GROUP BY ALL
