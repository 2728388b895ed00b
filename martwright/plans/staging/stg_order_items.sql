-- Order lines in dollars.
SELECT id AS order_item_id, order_id, product_id, quantity,
    (unit_price_cents * 0.01)::DECIMAL(16,2) AS unit_price
FROM raw_order_items
