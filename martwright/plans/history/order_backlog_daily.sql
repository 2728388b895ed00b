-- Orders per status after each load day.
WITH states AS (
    SELECT * FROM order_syncs JOIN range(1, 64) days(day) ON _batch_day <= day
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY sync_id DESC) = 1
)
SELECT DATE '2026-06-30' + day::INT AS business_date, lower(status) AS status,
    count(*) AS orders_count
FROM states GROUP BY ALL
