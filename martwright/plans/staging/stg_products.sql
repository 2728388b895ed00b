-- The catalog in dollars.
SELECT id AS product_id, name AS product_name, category,
    (price_cents * 0.01)::DECIMAL(16,2) AS price, created_at
FROM raw_products
