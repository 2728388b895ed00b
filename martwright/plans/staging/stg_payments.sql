-- Payments in dollars, with a lower-case method.
SELECT id AS payment_id, order_id, lower(payment_method) AS payment_method,
    (amount_cents * 0.01)::DECIMAL(16,2) AS amount, paid_at
FROM raw_payments
