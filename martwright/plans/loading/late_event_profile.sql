-- How late the events of each date were loaded.
WITH delays AS (
    SELECT event_ts::DATE AS event_date,
        (DATE '2026-06-30' + _batch_day - event_ts::DATE)::INT AS delay
    FROM raw_events WHERE event_ts >= '2026-07-01' AND event_ts < '2026-08-30'
),
ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY event_date ORDER BY delay)
        >= 99 * count(*) OVER (PARTITION BY event_date) AS covers_most
    FROM delays
)
SELECT event_date, count(*) AS events_count, count(*) FILTER (delay > 0) AS late_count,
    count(*) FILTER (delay > 1) AS beyond_lookback_count, max(delay) AS max_delay_days,
    min(delay) FILTER (covers_most) AS p99_delay_days, max(delay) > 1 AS needs_backfill
FROM ranked GROUP BY event_date
