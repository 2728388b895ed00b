-- The whole clickstream.
SELECT id AS event_id, customer_id, event_type, page, event_ts FROM raw_events
