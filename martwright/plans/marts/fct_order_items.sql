-- Order lines whose order and product exist.
SELECT md5(coalesce(length(order_id::TEXT) || ':' || order_id, 'null') || '|'
        || coalesce(length(product_id::TEXT) || ':' || product_id, 'null')) AS order_item_key,
    i.id AS order_item_id, order_id, customer_id, ordered_at, product_id, name AS product_name,
    category, quantity, (unit_price_cents * 0.01)::DECIMAL(16,2) AS unit_price,
    (quantity::HUGEINT * unit_price_cents)::DECIMAL(36,0) * 0.01 AS item_revenue
FROM raw_order_items i
JOIN raw_orders o ON o.id = i.order_id
JOIN raw_products p ON p.id = i.product_id
