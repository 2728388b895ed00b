-- The first twelve status versions of orders that have at least three.
WITH images AS (
    SELECT DISTINCT id, sync_id, updated_at, status
    FROM order_syncs WHERE updated_at IS NOT NULL
),
starts AS (
    FROM images WINDOW in_time AS (PARTITION BY id ORDER BY updated_at, sync_id)
    QUALIFY row_number() OVER in_time = 1 OR status IS DISTINCT FROM lag(status) OVER in_time
),
eventful AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at, sync_id) AS valid_to
    FROM starts QUALIFY count(*) OVER (PARTITION BY id) >= 3
)
SELECT (row_number() OVER (ORDER BY id, updated_at, sync_id))::INT AS sort_position,
    id, status, updated_at AS valid_from, valid_to
FROM eventful QUALIFY sort_position <= 12
