-- A run opens a version if any value differs from those seen before.
WITH runs AS (
    SELECT day, (DATE '2026-07-01' + day)::TIMESTAMP AS run_at FROM unnest([20, 40, 63]) days(day)
),
seen AS (
    SELECT * FROM customer_syncs JOIN runs ON _batch_day <= day
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY sync_id DESC) = 1 AND NOT _deleted
),
packed AS (
    SELECT id, run_at, struct_pack(first_name, last_name, email, address, city, country_code,
        created_at, updated_at) AS details
    FROM seen
),
opened AS (
    FROM packed
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY id ORDER BY run_at)
)
SELECT id, details.*, run_at AS valid_from,
    lead(run_at, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY id ORDER BY run_at) AS valid_to
FROM opened
