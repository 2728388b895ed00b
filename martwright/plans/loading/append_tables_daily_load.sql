-- What each day holds after loading through 30, refusing 33, loading through 63 and reloading 59.
WITH matched AS (
    SELECT line_id, regexp_extract(line_text || ',',
        '^' || repeat('("(?:[^"]|"")*"|[^,"]*),', 5) || '$', ['e', 'c', 'k', 'p', 't']) AS parts
    FROM event_lines
),
pieces AS (
    SELECT line_id, parts.* FROM matched
),
fields AS (
    SELECT line_id, nullif(if(COLUMNS('^.$') LIKE '"%',
        replace(COLUMNS('^.$')[2:-2], '""', '"'), COLUMNS('^.$')), '')
    FROM pieces
),
events AS (
    SELECT line_id, try_cast(e AS BIGINT) AS event_id, try_cast(c AS BIGINT) AS customer_id,
        k AS event_type, p AS page, try_cast(t AS TIMESTAMP) AS event_ts
    FROM fields
    WHERE e SIMILAR TO '\d{1,18}' AND (c IS NULL OR c SIMILAR TO '\d{1,18}')
        AND (t IS NULL OR t SIMILAR TO '\d{4}-.*' AND t >= '0001'
            AND t = strftime(try_cast(t AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g'))
),
landed AS (
    SELECT 'raw_order_items' AS table_name, _batch_day AS batch_day,
        quantity::HUGEINT * unit_price_cents AS cents, NULL::TIMESTAMP AS event_ts, 1 AS one
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_payments', _batch_day, amount_cents, NULL, 1 FROM raw_payments
    UNION ALL
    SELECT 'raw_events', _batch_day, NULL, event_ts, 1 FROM raw_events
    UNION ALL
    SELECT 'raw_events', _batch_day, NULL, event_ts, 1
    FROM events JOIN event_lines USING (line_id)
    WHERE event_id NOT IN (SELECT id FROM raw_events)
    QUALIFY line_id = min(line_id) OVER (PARTITION BY event_id)
),
days AS (
    SELECT unnest(['raw_order_items', 'raw_payments', 'raw_events']) AS table_name,
        range::INTEGER AS batch_day
    FROM range(1, 64)
)
SELECT table_name, batch_day,
    CASE WHEN batch_day <= 30 THEN 1 WHEN batch_day = 59 THEN 4 ELSE 3 END AS last_call,
    count(one) AS row_count,
    if(table_name = 'raw_events', NULL, coalesce(sum(cents), 0)::DECIMAL(36,0) * 0.01) AS total,
    if(table_name = 'raw_events',
        count(*) FILTER (event_ts >= '2026-07-01' AND event_ts < '2026-09-02'), NULL) AS fact_rows
FROM days LEFT JOIN landed USING (table_name, batch_day)
GROUP BY table_name, batch_day
