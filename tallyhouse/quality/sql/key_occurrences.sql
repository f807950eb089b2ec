-- How often each value of each staging model's key occurs.
WITH keys(model, column_name, key_value) AS (
    SELECT 'customers', 'customer_id', customer_id FROM raw_customers
    UNION ALL SELECT 'orders', 'order_id', order_id FROM raw_orders
    UNION ALL SELECT 'products', 'product_id', product_id FROM raw_products
    UNION ALL SELECT 'sellers', 'seller_id', seller_id FROM raw_sellers
    UNION ALL
    SELECT 'category_translation', 'product_category_name', product_category_name FROM raw_category_translation
    UNION ALL SELECT 'order_items', 'surrogate_key', order_id || '-' || order_item_id FROM raw_order_items
    UNION ALL SELECT 'order_payments', 'surrogate_key', order_id || '-' || payment_sequential FROM raw_order_payments
    UNION ALL SELECT 'order_reviews', 'surrogate_key', review_id || '-' || order_id FROM raw_order_reviews
)
SELECT *, count(*) AS occurrences
FROM keys
GROUP BY ALL
