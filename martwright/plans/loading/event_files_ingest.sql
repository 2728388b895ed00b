-- What becomes of each delivered clickstream line.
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
)
SELECT line_id,
    CASE WHEN event_id IS NULL THEN 'malformed'
        WHEN event_id IN (SELECT id FROM raw_events) THEN 'known'
        WHEN line_id > min(line_id) OVER (PARTITION BY event_id) THEN 'repeat'
        ELSE 'loaded' END AS outcome,
    event_id, customer_id, event_type, page, event_ts
FROM event_lines LEFT JOIN events USING (line_id)
