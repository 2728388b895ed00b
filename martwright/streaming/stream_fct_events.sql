-- Every event from the first date on.
SELECT id AS event_id, customer_id, event_type, page, event_ts, event_ts::DATE AS event_date
FROM raw_events WHERE event_ts >= '2026-07-01'
