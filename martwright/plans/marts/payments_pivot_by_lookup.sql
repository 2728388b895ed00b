-- The total and the number of non-zero orders of each pivot column.
WITH methods AS (
    SELECT payment_method AS method FROM payment_methods
    UNION ALL
    SELECT unnest(['bank_transfer', 'credit_card', 'debit_card', 'gift_card', 'pix'])
    WHERE NOT EXISTS (FROM payment_methods)
),
headings AS (
    SELECT row_number() OVER (ORDER BY method) AS place, method FROM methods
    UNION ALL SELECT 0, 'total'
),
cells AS (
    SELECT place, method, order_id, sum(amount_cents) AS cents
    FROM headings LEFT JOIN raw_payments ON place = 0 OR lower(payment_method) = method
    GROUP BY ALL
)
SELECT place::INT AS column_position, method || '_amount' AS column_name,
    coalesce(sum(cents), 0)::DECIMAL(36,0) * 0.01 AS column_sum,
    count(*) FILTER (cents <> 0) AS nonzero_orders
FROM cells GROUP BY place, method
