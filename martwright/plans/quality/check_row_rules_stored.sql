-- Every row rule with the rows that break it.
WITH broken(rule_name, row_id) AS (
    SELECT 'country_not_null', id FROM raw_customers WHERE country_code IS NULL
    UNION ALL
    SELECT 'customer_not_null', id FROM raw_orders WHERE customer_id IS NULL
    UNION ALL
    SELECT 'status_not_null', id FROM raw_orders WHERE status IS NULL
    UNION ALL
    SELECT 'status_accepted', id FROM raw_orders
    WHERE lower(status) NOT IN ('placed', 'shipped', 'completed', 'returned', 'cancelled')
    UNION ALL
    SELECT 'event_type_accepted', id FROM raw_events
    WHERE event_type NOT IN ('page_view', 'search', 'add_to_cart', 'checkout')
    UNION ALL
    SELECT 'price_positive', id FROM raw_products WHERE price_cents <= 0
    UNION ALL
    SELECT 'quantity_positive', id FROM raw_order_items WHERE quantity <= 0
    UNION ALL
    SELECT 'amount_positive', id FROM raw_payments WHERE amount_cents <= 0
    UNION ALL
    SELECT 'updated_after_ordered', id FROM raw_orders WHERE updated_at < ordered_at
)
SELECT *, if(rule_name = 'event_type_accepted', 'warn', 'error') AS severity FROM broken
