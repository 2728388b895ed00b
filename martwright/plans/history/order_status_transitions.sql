-- Counts and durations of moves between statuses.
WITH images AS (
    SELECT DISTINCT id, sync_id, updated_at, lower(status) AS status
    FROM order_syncs WHERE updated_at IS NOT NULL AND status IS NOT NULL
),
starts AS (
    FROM images WINDOW in_time AS (PARTITION BY id ORDER BY updated_at, sync_id)
    QUALIFY row_number() OVER in_time = 1 OR status IS DISTINCT FROM lag(status) OVER in_time
),
moves AS (
    SELECT status AS from_status, lead(status) OVER in_time AS to_status,
        (epoch_us(lead(updated_at) OVER in_time) - epoch_us(updated_at)) // 1000000 AS seconds
    FROM starts WINDOW in_time AS (PARTITION BY id ORDER BY updated_at, sync_id)
)
SELECT from_status, to_status, count(*) AS transitions,
    sum(seconds)::DOUBLE / count(*) AS mean_seconds,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    max(seconds) AS max_seconds
FROM moves WHERE to_status IS NOT NULL GROUP BY from_status, to_status
