-- Orders per status, most frequent first.
WITH counts AS (
    SELECT lower(status) AS status, count(*) AS orders_count FROM raw_orders GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY orders_count DESC, status NULLS LAST))::INT AS sort_position
FROM counts
