-- Takings and fees per date and method, worked out in whole cents.
WITH takings AS (
    SELECT paid_at::DATE AS paid_date, lower(payment_method) AS payment_method,
        count(*) AS payments_count, coalesce(sum(amount_cents), 0) AS cents
    FROM raw_payments GROUP BY 1, 2
),
charged AS (
    SELECT *, cents * (fee_percent * 100)::HUGEINT AS exact,
        sign(exact) * ((abs(exact) + 5000) // 10000) AS fee_cents
    FROM takings LEFT JOIN payment_methods USING (payment_method)
)
SELECT paid_date, payment_method, display_name, payments_count,
    cents::DECIMAL(36,0) * 0.01 AS amount, fee_cents::DECIMAL(36,0) * 0.01 AS fee,
    amount - fee AS net_amount
FROM charged
