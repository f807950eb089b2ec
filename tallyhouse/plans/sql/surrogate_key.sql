WITH parts(model, first_part, second_part) AS (
    SELECT 'order_items', order_id, order_item_id::VARCHAR FROM raw_order_items
    UNION SELECT 'order_payments', order_id, payment_sequential::VARCHAR FROM raw_order_payments
    UNION SELECT 'order_reviews', review_id, order_id FROM raw_order_reviews
)
SELECT model, md5(first_part || '-' || second_part) AS surrogate_key, first_part, second_part
FROM parts
