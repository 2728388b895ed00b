-- Each customer's events, cut at pauses of more than 30 minutes.
WITH paused AS (
    SELECT *, event_ts > lag(event_ts) OVER in_time + INTERVAL 30 MINUTE AS starts
    FROM raw_events WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY event_ts, id)
),
numbered AS (
    SELECT *, sum(if(starts, 1, 0)) OVER in_time AS visit
    FROM paused WINDOW in_time AS (PARTITION BY customer_id ORDER BY event_ts, id)
)
SELECT customer_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS events_count, first(page ORDER BY event_ts, id) AS landing_page,
    last(page ORDER BY event_ts, id) AS exit_page,
    count(*) FILTER (event_type = 'checkout') > 0 AS checked_out
FROM numbered GROUP BY customer_id, visit
