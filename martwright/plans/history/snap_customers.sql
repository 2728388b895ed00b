-- A run opens a version if the change time is later than any seen before.
WITH runs AS (
    SELECT day, (DATE '2026-07-01' + day)::TIMESTAMP AS run_at FROM unnest([20, 40, 63]) days(day)
),
seen AS (
    SELECT * FROM customer_syncs JOIN runs ON _batch_day <= day
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY sync_id DESC) = 1 AND NOT _deleted
),
opened AS (
    FROM seen
    WINDOW earlier AS (
        PARTITION BY id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 0
        OR first_value(updated_at) OVER earlier IS NOT NULL
            AND updated_at > max(updated_at) OVER earlier
)
SELECT id, first_name, last_name, email, address, city, country_code, created_at, updated_at,
    md5(coalesce(length(id::TEXT) || ':' || id, 'null') || '|'
        || coalesce(length(updated_at::TEXT) || ':' || updated_at, 'null')) AS scd_id,
    updated_at AS scd_updated_at, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY id ORDER BY day) AS valid_to
FROM opened
