-- Products with their price tier.
SELECT id AS product_id, name AS product_name, category,
    (price_cents * 0.01)::DECIMAL(16,2) AS price,
    CASE WHEN price_cents >= 5000 THEN 'premium' WHEN price_cents >= 1500 THEN 'standard'
        ELSE 'budget' END AS price_tier,
    created_at
FROM raw_products
