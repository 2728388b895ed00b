-- The three products with the most revenue per category and price tier.
WITH sales AS (
    SELECT product_id, category,
        CASE WHEN price_cents >= 5000 THEN 'premium' WHEN price_cents >= 1500 THEN 'standard'
            ELSE 'budget' END AS price_tier,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(quantity::HUGEINT * unit_price_cents), 0)::DECIMAL(36,0) * 0.01 AS revenue,
        count(DISTINCT customer_id) AS buyers
    FROM raw_order_items i
    JOIN raw_orders o ON o.id = i.order_id
    JOIN raw_products p ON p.id = i.product_id
    WHERE lower(status) <> 'cancelled' GROUP BY 1, 2, 3
)
SELECT product_id, category, price_tier, (row_number() OVER shelf)::INT AS sales_rank,
    units, revenue, buyers
FROM sales WINDOW shelf AS (PARTITION BY category, price_tier ORDER BY revenue DESC, product_id)
QUALIFY sales_rank <= 3
