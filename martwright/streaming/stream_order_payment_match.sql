-- Each order with the payments made within two hours.
SELECT o.id AS order_id, ordered_at, count(p.id) AS payments_in_time,
    coalesce(sum(amount_cents), 0)::DECIMAL(36,0) * 0.01 AS amount_in_time,
    count(p.id) = 0 AS overdue
FROM raw_orders o
LEFT JOIN raw_payments p
    ON p.order_id = o.id AND paid_at BETWEEN ordered_at AND ordered_at + INTERVAL 120 MINUTE
GROUP BY o.id, ordered_at
