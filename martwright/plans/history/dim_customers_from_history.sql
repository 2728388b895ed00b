-- The customer dimension of the open versions.
WITH images AS (
    FROM customer_syncs WHERE NOT _deleted AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY sync_id DESC) = 1
),
versions AS (
    SELECT *, updated_at AS valid_from,
        lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
    FROM images
),
accounts AS (
    FROM versions WHERE valid_to IS NULL
),
titled AS (
    SELECT name, array_to_string(list_transform(
        regexp_extract_all(name, '[\pL\pN]+|[^\pL\pN]+'),
        lambda w: if(regexp_matches(w, '^[\pL\pN]'), upper(w[1]) || lower(w[2:]), w)), '') AS title
    FROM (SELECT first_name AS name FROM accounts UNION SELECT last_name FROM accounts)
),
paid AS (
    SELECT order_id, sum(amount_cents) AS cents FROM raw_payments GROUP BY ALL
),
bought AS (
    SELECT customer_id, min(ordered_at) AS earliest, max(ordered_at) AS latest, count(*) AS n,
        sum(cents) FILTER (lower(status) <> 'returned') AS cents
    FROM raw_orders LEFT JOIN paid ON order_id = id
    WHERE lower(status) <> 'cancelled' GROUP BY customer_id
),
dimension AS (
    SELECT c.id AS customer_id,
        (SELECT title FROM titled WHERE name = c.first_name) AS first_name,
        (SELECT title FROM titled WHERE name = c.last_name) AS last_name,
        lower(email) AS email, city, upper(c.country_code) AS country_code, country_name, region,
        created_at AS customer_since, earliest AS first_order_at, latest AS most_recent_order_at,
        coalesce(n, 0) AS number_of_orders,
        coalesce(cents, 0)::DECIMAL(36,0) * 0.01 AS lifetime_value,
        (ntile(4) OVER (ORDER BY coalesce(cents, 0) DESC, c.id))::INT AS ltv_quartile
    FROM accounts c
    LEFT JOIN country_codes k ON k.country_code = upper(c.country_code)
    LEFT JOIN bought b ON b.customer_id = c.id
)
FROM dimension
