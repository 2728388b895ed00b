-- Customers per day who reach each step, taking every step as early as possible.
WITH steps AS (
    SELECT customer_id, event_ts::DATE AS event_date, event_type, event_ts
    FROM raw_events WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
),
views AS (
    SELECT customer_id, event_date, min(event_ts) AS viewed_at
    FROM steps WHERE event_type = 'page_view' GROUP BY ALL
),
adds AS (
    SELECT customer_id, event_date, min(event_ts) AS added_at
    FROM steps JOIN views USING (customer_id, event_date)
    WHERE event_type = 'add_to_cart' AND event_ts > viewed_at GROUP BY ALL
),
checkouts AS (
    SELECT customer_id, event_date, min(event_ts) AS checked_out_at
    FROM steps JOIN adds USING (customer_id, event_date)
    WHERE event_type = 'checkout' AND event_ts > added_at GROUP BY ALL
)
SELECT event_date, count(*) AS viewed, count(added_at) AS added,
    count(checked_out_at) AS checked_out
FROM views
LEFT JOIN adds USING (customer_id, event_date)
LEFT JOIN checkouts USING (customer_id, event_date)
GROUP BY event_date
