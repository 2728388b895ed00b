-- Events per hour and type.
SELECT date_trunc('hour', event_ts) AS hour_start, event_type, count(*) AS events_count,
    count(*) - count(customer_id) AS anonymous_count
FROM raw_events WHERE event_ts IS NOT NULL GROUP BY 1, 2
