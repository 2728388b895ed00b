-- A run opens a version if the status differs from the one seen before.
WITH runs AS (
    SELECT day, (DATE '2026-07-01' + day)::TIMESTAMP AS run_at FROM unnest([30, 31, 63]) days(day)
),
seen AS (
    SELECT * FROM order_syncs JOIN runs ON _batch_day <= day
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY sync_id DESC) = 1
),
opened AS (
    FROM seen WINDOW by_run AS (PARTITION BY id ORDER BY day)
    QUALIFY row_number() OVER by_run = 1 OR status IS DISTINCT FROM lag(status) OVER by_run
)
SELECT id, customer_id, status, ordered_at, updated_at,
    md5(coalesce(length(id::TEXT) || ':' || id, 'null') || '|'
        || coalesce(length(run_at::TEXT) || ':' || run_at, 'null')) AS scd_id,
    run_at AS scd_updated_at, run_at AS valid_from,
    lead(run_at) OVER (PARTITION BY id ORDER BY day) AS valid_to
FROM opened
