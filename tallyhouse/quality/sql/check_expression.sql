-- Counts, rates, ranks and gaps cannot leave their bounds, whatever the raw tables hold.
-- uses: category_revenue_and_volume, seller_performance, delivery_time_review_score
SELECT
    'delivery_time_review_score' AS model,
    'delivery_time_days' AS column_name,
    order_id || '-' || product_category AS row_key,
    delivery_time_days::VARCHAR AS value
FROM delivery_time_review_score
WHERE delivery_time_days < 0
UNION ALL
SELECT 'seller_performance', 'avg_review_score', seller_id, avg_review_score::VARCHAR
FROM seller_performance
WHERE avg_review_score NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'seller_performance', 'total_revenue', seller_id, total_revenue::VARCHAR
FROM seller_performance
WHERE total_revenue < 0
UNION ALL
SELECT 'category_revenue_and_volume', 'total_revenue', product_category_name_english, total_revenue::VARCHAR
FROM category_revenue_and_volume
WHERE total_revenue < 0
