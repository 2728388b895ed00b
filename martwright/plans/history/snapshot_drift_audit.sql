-- Rows that only the open versions, or only the source, have.
WITH runs AS (
    SELECT day, (DATE '2026-07-01' + day)::TIMESTAMP AS run_at FROM unnest([20, 40, 63]) days(day)
),
seen AS (
    SELECT * FROM customer_syncs JOIN runs ON _batch_day <= day
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY sync_id DESC) = 1 AND NOT _deleted
),
movable AS (
    SELECT *, first_value(updated_at) OVER (PARTITION BY id ORDER BY day) IS NOT NULL AS dated
    FROM seen
),
captured AS (
    SELECT id, first_name, last_name, email, address, city, country_code, created_at, updated_at
    FROM movable
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY if(dated, updated_at, NULL) DESC NULLS LAST, day) = 1
),
latest AS (
    SELECT id, first_name, last_name, email, address, city, country_code, created_at, updated_at
    FROM seen WHERE day = 63
)
SELECT 'history' AS side, * FROM (FROM captured EXCEPT FROM latest)
UNION ALL
SELECT 'source', * FROM (FROM latest EXCEPT FROM captured)
