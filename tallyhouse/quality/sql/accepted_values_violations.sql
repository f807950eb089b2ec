SELECT 'order_reviews' AS model, 'review_score' AS column_name, review_score::VARCHAR AS value, count(*) AS row_count
FROM raw_order_reviews
WHERE review_score NOT BETWEEN 1 AND 5
GROUP BY review_score
UNION ALL
SELECT 'orders', 'order_status', order_status, count(*)
FROM raw_orders
WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'approved')
GROUP BY order_status
