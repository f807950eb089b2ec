-- uses: customer_repeat_rate, time_between_orders, first_order_retention
-- uses: category_revenue_and_volume, seller_performance, delivery_time_review_score
SELECT 'staged_customers' AS view_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'staged_geolocation', count(*) FROM raw_geolocation
UNION ALL SELECT 'staged_order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'staged_order_payments', count(*) FROM raw_order_payments
UNION ALL SELECT 'staged_order_reviews', count(*) FROM raw_order_reviews
UNION ALL SELECT 'staged_orders', count(*) FROM raw_orders
UNION ALL SELECT 'staged_products', count(*) FROM raw_products
UNION ALL SELECT 'staged_sellers', count(*) FROM raw_sellers
UNION ALL SELECT 'staged_category_translation', count(*) FROM raw_category_translation
UNION ALL SELECT 'customer_repeat_rate', count(*) FROM customer_repeat_rate
UNION ALL SELECT 'time_between_orders', count(*) FROM time_between_orders
UNION ALL SELECT 'first_order_retention', count(*) FROM first_order_retention
UNION ALL SELECT 'category_revenue_and_volume', count(*) FROM category_revenue_and_volume
UNION ALL SELECT 'seller_performance', count(*) FROM seller_performance
UNION ALL SELECT 'delivery_time_review_score', count(*) FROM delivery_time_review_score
