-- Payments per order, in total and by method.
WITH paid AS (
    SELECT order_id, lower(payment_method) AS method, amount_cents * 0.01 AS dollars
    FROM raw_payments
)
SELECT order_id, sum(dollars) AS total_amount,
    sum(if(method = 'bank_transfer', dollars, 0)) AS bank_transfer_amount,
    sum(if(method = 'credit_card', dollars, 0)) AS credit_card_amount,
    sum(if(method = 'debit_card', dollars, 0)) AS debit_card_amount,
    sum(if(method = 'gift_card', dollars, 0)) AS gift_card_amount,
    sum(if(method = 'pix', dollars, 0)) AS pix_amount
FROM paid GROUP BY ALL
