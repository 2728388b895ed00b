-- Active customers per weekly cohort and week since.
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('week', ordered_at)::DATE AS week
    FROM raw_orders
    WHERE lower(status) <> 'cancelled' AND ordered_at IS NOT NULL
        AND customer_id IN (SELECT id FROM raw_customers)
),
firsts AS (
    SELECT customer_id, min(week) AS cohort_week FROM active GROUP BY ALL
),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM firsts
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, count(*) AS active_customers,
    cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (customer_id) GROUP BY 1, 2, 4
