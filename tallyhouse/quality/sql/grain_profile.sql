WITH counts(table_name, key_columns, row_count, distinct_keys) AS (
    SELECT 'orders', 'order_id', count(*), count(DISTINCT order_id) FROM raw_orders
    UNION ALL SELECT 'customers', 'customer_id', count(*), count(DISTINCT customer_id) FROM raw_customers
    UNION ALL SELECT 'customers', 'customer_unique_id', count(*), count(DISTINCT customer_unique_id) FROM raw_customers
    UNION ALL SELECT 'order_items', 'order_id', count(*), count(DISTINCT order_id) FROM raw_order_items
    UNION ALL SELECT 'order_items', 'order_id,order_item_id', count(*), count(DISTINCT (order_id, order_item_id))
    FROM raw_order_items
    UNION ALL SELECT 'order_payments', 'order_id', count(*), count(DISTINCT order_id) FROM raw_order_payments
    UNION ALL
    SELECT 'order_payments', 'order_id,payment_sequential', count(*), count(DISTINCT (order_id, payment_sequential))
    FROM raw_order_payments
    UNION ALL SELECT 'order_reviews', 'review_id', count(*), count(DISTINCT review_id) FROM raw_order_reviews
    UNION ALL SELECT 'order_reviews', 'review_id,order_id', count(*), count(DISTINCT (review_id, order_id))
    FROM raw_order_reviews
)
SELECT *, row_count = distinct_keys AS is_grain
FROM counts
