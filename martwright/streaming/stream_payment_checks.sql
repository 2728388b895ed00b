-- Each payment with the checks it breaks.
WITH checked AS (
    SELECT id AS payment_id, order_id, lower(p.payment_method) AS payment_method,
        (amount_cents * 0.01)::DECIMAL(16,2) AS amount,
        nullif(concat_ws(',',
            if(p.payment_method IS NULL, 'not_null', NULL),
            if(amount_cents <= 0, 'positive_value', NULL),
            if(p.payment_method IS NOT NULL AND m.payment_method IS NULL, 'relationships', NULL)
        ), '') AS failed_checks
    FROM raw_payments p LEFT JOIN payment_methods m ON m.payment_method = lower(p.payment_method)
)
SELECT *, if(failed_checks IS NULL, 'clean', 'quarantine') AS destination FROM checked
